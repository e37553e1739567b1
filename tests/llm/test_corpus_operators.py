"""Each corpus operator against a plain version of it, on small made-up rows with odd ones."""

import gzip
import json
import textwrap
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from ratewise.llm import (byte_bpe, decontaminate, language_id, license_scan, line_dedup,
                          line_quality, minhash_dedup, suffix_dedup, tool_calls, warc_derivatives)
from ratewise.llm.components import connected_components
from ratewise.llm.vocabulary import ENGLISH_RANKS, read_ranks, tokenizer_file

# Invented sentences.
LONG = " ".join(f"word{i} and{i % 7}" for i in range(60))
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXTS = [LONG, LONG, LONG + " more", "A first line here.\n" + LONG, None, "", " \n\t", "x",
         "  a FIRST line here. \nown words", "naïve 漢字 😀 ½ " * 30, "a" * 3000, LONG[:300] + "!" + LONG[300:]]


@pytest.fixture(scope="module")
def docs(spark):
    # The extra columns bear the names of results.
    return spark.createDataFrame([(i, t, "en", 1.5) for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, kept string, n_lines double").cache()


def by_id(df):
    return {r[0]: r for r in df.collect()}


def test_shared_lines_stay_in_the_first_document_only(docs):
    got = by_id(line_dedup.drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", "kept_text"))
    assert got[0][3] == LONG and got[1][1:] == (1, 1, "") and got[3][1:] == (2, 1, "A first line here.")
    assert got[8][1:] == (2, 1, "own words") and got[4][1:] == (1, 0, "") and got[6][3] == " \n\t"


def test_rows_without_or_with_repeated_ids_keep_their_lines(spark):
    rows = [(None, "one long line of text"), (1, "one long line of text"), (1, "one long line of text")]
    got = line_dedup.drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert [r["n_dropped"] for r in got.collect()] == [0, 0, 0]


def test_tokens_equal_those_of_the_public_library(docs):
    ranks = read_ranks(tokenizer_file(ENGLISH_RANKS))
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode_documents(docs, ranks)
    for r in encoded.withColumn("back", byte_bpe.decoder(ranks)(encoded.token_ids)).collect():
        text = r["text"] or ""
        assert np.frombuffer(r["token_ids"], "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(r["back"]) == text.encode() and r["n_tokens"] == len(r["token_ids"]) // 4
    both = docs.select(byte_bpe.round_trip(ranks)(docs.text).alias("r"), "text").select("r.*", "text").collect()
    assert all(bytes(r["decoded"]) == (r["text"] or "").encode() for r in both)
    assert sorted(bytes(r["token_ids"]) for r in both) == sorted(bytes(r["token_ids"]) for r in encoded.collect())


def test_languages_are_told_apart_on_held_out_texts(spark, data_dir):
    texts = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    model = language_id.learn_from_documents(texts)
    held = language_id.identify_languages(texts.where(language_id.held_out()), model).collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in held]) > 0.95
    odd = spark.createDataFrame([(1, None), (2, "12 ²!"), (3, "the " * 9000), (4, "x" * 5000)], "doc_id long, text string")
    got = by_id(language_id.identify_languages(odd, model).select("doc_id", "lang_pred", "score"))
    assert got[1][1:] == got[2][1:] == ("und", 0.0) and all(0 < got[i][2] <= 1 for i in (3, 4))


def test_a_word_scores_as_the_sum_over_its_segmentations():
    pieces = {b"a": 0, b"b": 1, b"ab": 2}
    model = language_id.PieceModel(["x"], pieces, np.array([[.5], [.3], [.2], [0]]))
    # aab = a|a|b or a|ab
    assert np.isclose(np.exp(model.word_scores([b"aab"])[0, 0]), .5 * .5 * .3 + .5 * .2)
    assert np.isclose(model.word_scores([b"b" * 900])[0, 0], 900 * np.log(.3))


def test_random_words_score_as_brute_force():
    rng = np.random.default_rng(2)
    pieces = {bytes(p): i for i, p in enumerate({tuple(rng.integers(97, 100, n)) for n in (1, 1, 2, 3, 5, 9, 14) * 12})}
    pieces |= {p: len(pieces) + i for i, p in enumerate({b"a", b"b", b"c"} - set(pieces))}
    chance = rng.random((len(pieces) + 1, 2))
    chance[-1] = 0
    model = language_id.PieceModel(["x", "y"], pieces, chance)

    def total(word):
        return 1 if not word else sum(total(word[n:]) * chance[pieces[word[:n]]]
                                      for n in range(1, len(word) + 1) if word[:n] in pieces)

    words = [bytes(rng.integers(97, 100, n).astype(np.uint8)) for n in (1, 2, 3, 7, 7, 12, 15)] + [*pieces][:9]
    assert np.allclose(np.exp(model.word_scores(words)), [total(w) for w in words])


def test_scripts_without_spaces_are_told_apart(spark):
    rng = np.random.default_rng(3)
    # Made-up texts of common characters; both languages share some of them.
    letters = {"zh": "的一是不了人我在有他这为之大来以个中上们国和地到说时要就出会", "ja": "のにはをたがでてとしれさあいうるもかなこ国人大一中上出時"}
    rows = [(i, "".join(rng.choice(list(letters[lang]), 80)), lang) for i, lang in enumerate(["zh", "ja"] * 100)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language_id.identify_languages(
        texts.where(language_id.held_out()), language_id.learn_from_documents(texts)).collect()
    assert len(found) > 30 and all(r["lang"] == r["lang_pred"] for r in found)


def test_without_labels_every_language_is_undetermined(spark):
    texts = spark.createDataFrame([(1, "some unlabelled words", None)], "doc_id long, text string, lang string")
    found = language_id.identify_languages(texts, language_id.learn_from_documents(texts)).collect()
    assert [(r["lang_pred"], r["score"]) for r in found] == [("und", 0.0)]


def test_near_duplicates_equal_brute_force(docs, spark):
    def words(text):
        w = (text or "").encode().lower().split()
        return {tuple(w[i:i + 2]) for i in range(max(1, len(w) - 1))} if w else set()
    sets, group = [words(t) for t in TEXTS], list(range(len(TEXTS)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = by_id(minhash_dedup.near_duplicates(docs, shingle_words=2))
    assert {i: (r[1], r[2]) for i, r in got.items()} == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert minhash_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_families_with_more_blocks_than_members_are_compared(spark, monkeypatch):
    monkeypatch.setattr(minhash_dedup, "BLOCK_SHINGLES", 10)
    words = [f"w{i}" for i in range(400)]
    # Neighbours share over 80 percent, the first and the last less.
    texts = [(i, " ".join(words[i * 20:i * 20 + 300])) for i in range(5)]
    got = minhash_dedup.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), shingle_words=2)
    assert {r["doc_id"]: r["component_id"] for r in got.collect()} == {i: 0 for i in range(5)}


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


def test_repeated_strings_equal_brute_force(docs):
    seen, expected = set(), {}
    for i, text in enumerate(TEXTS):
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for k in range(len(raw) - 99):
            gone[k:k + 100] |= raw[k:k + 100] in seen
            seen.add(raw[k:k + 100])
        expected[i] = (len(raw), gone.sum(), bytes(np.frombuffer(raw, np.uint8)[~gone]))
    got = by_id(suffix_dedup.remove_repeats(docs))
    assert {i: (r[1], r[2], bytes(r[4])) for i, r in got.items()} == expected


def test_benchmark_items_are_found_inside_documents(spark):
    item = " ".join(f"q{i}" for i in range(30))
    texts = [(1, f"{LONG} {item.upper()}, {LONG}"), (2, LONG), (3, None), (4, item), (5, "three short words")]
    items = [(7, item), (8, None), (9, ""), (10, "Three short, words!"), (11, LONG[-5:] + " unlike anything else here")]
    got = decontaminate.find_items(spark.createDataFrame(texts, "doc_id long, text string"),
                                   spark.createDataFrame(items, "item_id long, text string"))
    assert {(r[0], r[1], r[2]) for r in got.collect()} == {(1, 7, 1.0), (4, 7, 1.0), (5, 10, 1.0)}


def test_short_benchmark_items_are_found_in_short_documents(spark):
    # Each document is the item with words around it.
    docs = spark.createDataFrame([(n, " ".join(["one two three", *"abcdefgh"[:n]])) for n in range(9)],
                                 "doc_id long, text string")
    found = decontaminate.find_items(docs, spark.createDataFrame([(1, "One, two three")], "item_id long, text string"))
    assert sorted(r["doc_id"] for r in found.collect()) == list(range(9))


def test_fingerprints_within_the_radius_equal_brute_force():
    rng = np.random.default_rng(4)
    known = rng.integers(0, 256, (300, 8), np.uint8)
    flips = (rng.random((300, 64)) < rng.random((300, 1)) * 0.6).astype(np.uint8)
    wanted = known ^ np.packbits(flips, axis=1)
    apart = np.bitwise_count(wanted[:, None] ^ known).sum(axis=2)
    assert list(zip(*decontaminate.FingerprintIndex(known).within_radius(wanted))) == [
        tuple(x) for x in np.argwhere(apart <= decontaminate.RADIUS)]


def test_line_quality_keeps_prose_and_rejects_menus(spark):
    prose = "\n".join(f"Line {i} tells of thing{i} and of other{i} things." for i in range(12))
    menu = "\n".join(f"Home{i} | About{i} | Contact{i} | More{i}" for i in range(12))
    rows = [(1, prose), (2, menu), (3, None), (4, "same words again " * 40)]
    got = by_id(line_quality.clean_lines(spark.createDataFrame(rows, "doc_id long, text string"))
                .select("doc_id", "kept", "base_failed", "n_repeat_words", "n_words"))
    assert [got[i][1] for i in (1, 2, 3, 4)] == [True, False, False, False]
    assert got[4][2:] == (True, 120, 120) and got[3][2:] == (True, 0, 0)


def test_licences_match_as_whole_texts(spark):
    known = license_scan.known_licenses(spark)
    mit = next(r["text"] for r in known.collect() if r["license_id"] == "MIT")
    rows = [(1, "COPYRIGHT (c) 1999 Nobody\n" + mit.upper()), (2, mit + " and more"), (3, None), (4, "?!")]
    got = by_id(license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), known)
                .select("doc_id", "license_id"))
    assert [got[i][1] for i in (1, 2, 3, 4)] == ["MIT", None, None, None]


def test_wrapped_and_titled_licences_match(spark):
    known = license_scan.known_licenses(spark)
    texts = {r["license_id"]: r["text"] for r in known.collect()}
    body = texts["MIT"].partition("\n")[2]
    # Made-up holders.
    rows = [(f"{name} {width}", "Copyright Nobody, Inc.\n\n" + "\n".join(textwrap.wrap(text, width)))
            for name, text in texts.items() if "GPL" not in name for width in (40, 66, 79)]
    # These hold a notice of their own, which ends with its line.
    rows += [(name, textwrap.indent(text, " # ")) for name, text in texts.items() if "GPL" in name]
    rows += [("MIT bare", body), ("MIT titled", "The MIT License (MIT)\n\nCopyright © 2020 Nobody\n" + body),
             ("BSD-3-Clause named", "Copyright (c) 2020, Nobody\nAll rights reserved.\n\n" + texts["BSD-3-Clause"]
              .replace("name of the copyright holder", "name of Nobody").replace("\n2. ", "\n* "))]
    got = license_scan.scan_licenses(spark.createDataFrame(rows, "name string, text string"), known).collect()
    assert len(got) == len(rows) and [r["name"] for r in got if r["license_id"] != r["name"].split()[0]] == []


def test_only_names_may_differ_in_a_licence(spark):
    known = license_scan.known_licenses(spark)
    text = next(r["text"] for r in known.collect() if r["license_id"] == "BSD-3-Clause")
    usual = "the copyright holder"
    # Made-up holders; the second one adds a condition.
    names = ["Nobody and the " + "Very Long Society " * 15, "Nobody, who must be paid 100 dollars a year by every user"]
    rows = [(i, text.replace(usual, name)) for i, name in enumerate(names)]
    assert all(f"name of {name}" in text for (_, text), name in zip(rows, names))
    got = by_id(license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), known)
                .select("doc_id", "license_id"))
    assert [got[i][1] for i in (0, 1)] == ["BSD-3-Clause", None]


def test_long_runs_of_title_words_are_no_licence(spark):
    docs = spark.createDataFrame([(1, "new " * 100_000), (2, "2 " * 100_000 + "permission ")], "doc_id long, text string")
    got = license_scan.scan_licenses(docs, license_scan.known_licenses(spark)).collect()
    assert sorted((r["doc_id"], r["license_id"]) for r in got) == [(1, None), (2, None)]


def test_documents_are_not_shuffled_to_find_licences(spark):
    docs = spark.range(10).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    found = license_scan.scan_licenses(docs, license_scan.known_licenses(spark))
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert found.count() == 10


def test_calls_meet_their_results(spark):
    # Made-up calls of an invented tool.
    call = [("c1", "find", '{"q": "x", "n": 2}'), ("c2", "find", '{"n": "two"}'), (None, "other", "no json")]
    rows = [(1, 0, None, call, None), (1, 1, "found", None, "c1"), (1, 2, "lost", None, "c9")]
    messages = spark.createDataFrame(
        rows, "conv_id long, turn long, text string, "
              "tool_calls array<struct<id:string,name:string,arguments:string>>, tool_call_id string")
    tools = {"find": {"properties": {"q": {"type": "string"}, "n": {"type": "integer"}}, "required": ["q"]}}
    got = {r["call_id"]: r for r in tool_calls.link_tool_calls(messages, tools).collect()}
    assert got["c1"]["status"] == "linked" and got["c1"]["faults"] == []
    assert json.loads(got["c1"]["json"])["result"] == "found"
    assert got["c2"]["status"] == "no_result" and sorted(got["c2"]["faults"]) == ["missing: q", "wrong: n"]
    assert got["c9"]["status"] == "no_call" and got[None]["faults"] == ["unknown tool"]


def test_every_call_and_result_with_a_repeated_id_stays(spark):
    # Made-up calls of an invented tool; each turn numbers its calls anew.
    def made(*names):
        return [("call_0", name, "{}") for name in names]
    rows = [(1, 0, None, made("a"), None), (1, 1, "for a", None, "call_0"),
            (1, 2, None, made("b"), None),
            (1, 3, None, made("c", "d"), None), (1, 4, "for c", None, "call_0"), (1, 5, "for d", None, "call_0"),
            (1, 6, "one more", None, "call_0"),
            (2, 0, "too early", None, "call_0"), (2, 1, None, made("e"), None), (2, 1, None, made("e"), None),
            (None, 0, None, made("f"), None), (None, 0, None, made("g"), None), (None, 1, "whose?", None, "call_0")]
    messages = spark.createDataFrame(
        rows, "conv_id long, turn long, text string, "
              "tool_calls array<struct<id:string,name:string,arguments:string>>, tool_call_id string")
    got = tool_calls.link_tool_calls(messages, {"a": {}}).collect()
    found = [(r["status"], *map(json.loads(r["json"]).get, ("name", "result"))) for r in got]
    assert sorted(found, key=str) == sorted([
        ("linked", "a", "for a"), ("no_result", "b", None), ("linked", "c", "for c"), ("linked", "d", "for d"),
        ("no_call", None, "one more"), ("no_call", None, "too early"), ("no_result", "e", None),
        ("no_result", "e", None), ("no_result", "f", None), ("no_result", "g", None),
        ("no_call", None, "whose?")], key=str)


def test_archive_records_refer_to_their_response(spark):
    page = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\n\r\n<p>Caf\xe9 &amp; more<script>no</script>"
    rows = [("r1", "http://a.example", "2026", page), ("r2", None, None, None)]
    got = warc_derivatives.derive_records(spark.createDataFrame(
        rows, "record_id string, target_uri string, date string, content binary")).collect()
    kinds = {(r["refers_to"], r["warc_type"]): r for r in got}
    assert len(kinds) == 4 and kinds["r1", "conversion"]["block"] == "Café & more"
    about = json.loads(kinds["r1", "metadata"]["block"])
    assert about["conversion"] == kinds["r1", "conversion"]["record_id"]
    assert about["headers"] == [["Content-Type", "text/html; charset=latin-1"]]
    assert kinds["r2", "conversion"]["block"] == ""


def test_encoded_responses_give_their_text(spark):
    # Made-up pages; "cut" and "br" hold deliberately damaged or unreadable bytes.
    page = "<p>Café</p>".encode() + b"<p>more</p>" * 2000
    text = "\n".join(["Café"] + ["more"] * 2000)
    packed = gzip.compress(page)
    chunks = b"".join(b"%x;note=1\r\n%s\r\n" % (len(c), c) for c in (packed[:20], packed[20:])) + b"0\r\nX-End: 1\r\n\r\n"
    bare = zlib.compressobj(wbits=-15)
    sent = {"gzip": ("Content-Encoding: gzip", packed), "zlib": ("content-encoding: deflate", zlib.compress(page)),
            "bare": ("Content-Encoding: deflate", bare.compress(page) + bare.flush()),
            "both": ("Content-Encoding: gzip\r\nTransfer-Encoding: chunked", chunks),
            "members": ("Content-Encoding: gzip", gzip.compress(page[:50]) + gzip.compress(page[50:])),
            "undone": ("Content-Encoding: gzip\r\nTransfer-Encoding: chunked", page),
            "undone deflate": ("Content-Encoding: deflate", page), "undone br": ("Content-Encoding: br", page),
            "cut": ("Content-Encoding: gzip", packed[:-12]), "br": ("Content-Encoding: br", b"\x8b\xff\x80")}
    rows = [(k, None, None, f"HTTP/1.1 200 OK\r\n{head}\r\n\r\n".encode() + body) for k, (head, body) in sent.items()]
    got = {(r["refers_to"], r["warc_type"]): r["block"] for r in warc_derivatives.derive_records(spark.createDataFrame(
        rows, "record_id string, target_uri string, date string, content binary")).collect()}
    assert [k for k in sent if k not in ("cut", "br") and got[k, "conversion"] != text] == []
    assert got["cut", "conversion"].startswith("Café\nmore") and got["br", "conversion"] == ""
    about = {k: json.loads(got[k, "metadata"]) for k in sent}
    assert {k: a["not_decoded"] for k, a in about.items() if "not_decoded" in a} == {"br": "br"}
    assert all(about[k]["payload_digest"] == warc_derivatives.digest(body) for k, (_, body) in sent.items())


def test_arguments_are_checked_at_any_depth(spark):
    # Made-up calls of an invented tool.
    place = {"type": "object", "properties": {"zip": {"type": "string"}}, "required": ["zip"], "additionalProperties": False}
    tools = {"book": {"type": "object", "required": ["unit", "day"], "properties": {
        "unit": {"type": "string", "enum": ["é", "f"]}, "place": place, "n": {"type": ["integer", "null"]},
        "tags": {"type": "array", "items": {"type": "string", "enum": ["x", "y"]}}}}}
    cases = {
        '{"unit": "é", "day": 1, "other": [1], "n": null, "tags": ["x"], "place": {"zip": "1"}}': [],
        '{"unit": "k", "day": null, "n": 1.5, "tags": ["x", "z"]}': ["wrong: unit", "wrong: n", "wrong: tags"],
        '{"unit": "f", "place": {"city": "a"}, "tags": []}': ["missing: day", "missing: place.zip", "not listed: place.city"],
        '{"unit": 3, "day": "", "place": "a", "tags": "x"}': ["wrong: unit", "wrong: place", "wrong: tags"],
        '{}': ["missing: unit", "missing: day"], '[1]': ["arguments are no JSON object"], '{"unit"': ["arguments are no JSON object"],
    }
    messages = spark.createDataFrame(
        [("a", i, "", [(str(i), "book", text)], None) for i, text in enumerate(cases)],
        "conv_id string, turn int, text string, tool_calls array<struct<id:string,name:string,arguments:string>>, tool_call_id string")
    got = {int(r["call_id"]): sorted(r["faults"]) for r in tool_calls.link_tool_calls(messages, tools).collect()}
    assert got == {i: sorted(faults) for i, faults in enumerate(cases.values())}
