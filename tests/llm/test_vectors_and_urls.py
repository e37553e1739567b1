"""Vector clusters, vector codes and URL verdicts against plain versions of them."""

import hashlib

import numpy as np
import pytest

from ratewise.llm.centroid_clusters import VantagePointTree, cluster_vectors
from ratewise.llm.url_filter import ALLOW, BLOCK, UrlRule, judge_urls
from ratewise.llm.vector_codes import BallTree, compress_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string"
ODD = [None, [], [1.0] * 7, [1.0] * 7 + [None], [float("nan")] * 8, [float("inf")] + [0.0] * 7, [1e30] * 8]


def nearest(points, entries):
    distance = ((points[:, None] - entries) ** 2).sum(axis=2)
    return distance.argmin(axis=1), distance.min(axis=1)


@pytest.mark.parametrize("entries, points, spread", [(1, 5, 3), (2, 9, 2), (8, 500, 2), (90, 900, 4), (200, 3000, 500)])
def test_both_trees_find_the_first_of_the_nearest(entries, points, spread):
    rng = np.random.default_rng(entries)
    at, to = rng.integers(-spread, spread, (points, 6)), rng.integers(-spread, spread, (entries, 6))
    at[points // 2:] = at[0]  # half of all are copies
    for found in (VantagePointTree(to).nearest(at), BallTree.from_bytes(BallTree.over(at).to_bytes()).nearest(to)):
        assert [x.tolist() for x in found] == [x.tolist() for x in nearest(at, to)]


def test_balls_apart_are_owned_whole():
    rng = np.random.default_rng(1)
    entries = np.array([[0, 0], [10_000, 0], [0, 10_000]])
    tree = BallTree.over(np.concatenate([e + rng.integers(-50, 50, (300, 2)) for e in entries]))
    ball, _, place, _ = tree.owners(entries)
    assert len(ball) < 60 and (tree.end - tree.start)[ball].sum() == 900 and len(place) == 0


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(5)
    rows = [(int(i), rng.normal(i % 5, 0.2, 8).astype(np.float32).tolist(), int(i % 3) or None, "x") for i in range(400)]
    rows += [(400 + i, rows[7][1], 1, None) for i in range(200)]  # copies of one vector
    return rows, spark.createDataFrame(rows + [(900 + i, v, 1, None) for i, v in enumerate(ODD)], SCHEMA)


def test_clusters_equal_plain_rounds(vectors):
    rows, table = vectors
    at = np.floor(1024 * np.array([r[1] for r in rows])).astype(int)
    first = sorted(range(len(rows)), key=lambda i: hashlib.sha256(f"3:{rows[i][0]}".encode()).hexdigest())[:6]
    centroids = at[first]
    for _ in range(3):
        own, _ = nearest(at, centroids)
        centroids = np.array([at[own == c].sum(axis=0) // (own == c).sum() if (own == c).any() else centroids[c]
                              for c in range(6)])
    found, got = cluster_vectors(table, dims=8, clusters=6, rounds=3)
    assert got.tolist() == centroids.tolist()
    assert sorted(map(tuple, found.collect())) == [
        (r[0], c, d) for r, c, d in zip(rows, *map(np.ndarray.tolist, nearest(at, centroids)))]


def test_codes_equal_plain_rounds(vectors):
    rows, table = vectors
    at = np.floor(1024 * np.array([r[1] for r in rows])).astype(int).reshape(-1, 2, 4).swapaxes(0, 1)
    books = at[:, :20].copy()
    for _ in range(2):
        for part, book in zip(at, books):
            own, _ = nearest(part, book)
            for e in set(own):
                book[e] = part[own == e].sum(axis=0) // (own == e).sum()
    found, got = compress_vectors(table, dims=8, parts=2, entries=20, rounds=2, keep=("label",))
    assert got.tolist() == books.tolist()
    (a, far_a), (b, far_b) = (nearest(p, e) for p, e in zip(at, books))
    assert sorted(found.collect(), key=lambda r: r[0]) == [
        (r[0], r[2], f"{x:02x}{y:02x}", d) for r, x, y, d in zip(rows, a, b, (far_a + far_b).tolist())]


def test_few_or_no_vectors(vectors):
    _, table = vectors
    none = table.where("vec_id >= 900")
    assert cluster_vectors(none, dims=8)[0].count() == compress_vectors(none, dims=8)[0].count() == 0
    two = table.where("vec_id < 2")
    assert {r["distance"] for r in cluster_vectors(two, dims=8)[0].collect()} == {0}
    assert sorted(r["code"] for r in compress_vectors(two, dims=8)[0].collect()) == ["00000000", "01010101"]


# Made-up rules and addresses.
RULES = [UrlRule(ALLOW, "org", "/"), UrlRule(BLOCK, "bad.org", "/x"), UrlRule(ALLOW, "bad.org", "/x"),
         UrlRule(BLOCK, "bad.org", "/y/"), UrlRule(BLOCK, "spam.com", "/")]


def test_blocks_reach_aliases_but_not_what_a_rule_allows(spark):
    urls = {
        1: "http://A.Bad.ORG/y/1?q=/#f", 2: "https://bad.org/x/1", 3: "http://notbad.org/y/", 4: "http://org",
        5: "http://m.spam.com/?a", 6: "http://one.net/a#top", 7: "http://two.net/b", 8: "http://three.net/c",
        9: None, 10: "no address", 11: "", 12: "http://fine.org/", 13: "http://ONE.net/a", 14: "x://y.net/p://q"}
    links = [("http://one.net/a", "http://two.net/b"), ("http://hop.net/", "http://two.net/b"),
             ("http://hop.net/", "http://www.spam.com/gone"), ("http://fine.org/", "http://hop.net/"),
             ("http://three.net/c", None), (None, None), ("http://three.net/c", "http://four.net/")]
    pages = spark.createDataFrame([(i, u, "x") for i, u in urls.items()] + [(7, urls[7], "x")],
                                  "page_id long, url string, verdict string")
    got = judge_urls(pages, spark.createDataFrame(links, "a string, b string"), RULES).collect()
    assert len(got) == len(urls) + 1
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in got}
    assert got == {
        1: ("a.bad.org", "/y/1", "bad.org/y/", BLOCK), 2: ("bad.org", "/x/1", "bad.org/x", ALLOW),
        3: ("notbad.org", "/y/", "org/", ALLOW), 4: ("org", "", None, ALLOW),
        5: ("m.spam.com", "/", "spam.com/", BLOCK), 6: ("one.net", "/a", None, BLOCK),
        7: ("two.net", "/b", None, BLOCK), 8: ("three.net", "/c", None, ALLOW), 9: ("", "", None, ALLOW),
        10: ("", "", None, ALLOW), 11: ("", "", None, ALLOW), 12: ("fine.org", "/", "org/", ALLOW),
        13: ("one.net", "/a", None, BLOCK), 14: ("y.net", "/p://q", None, ALLOW)}
    assert judge_urls(pages.limit(0), spark.createDataFrame([], "a string, b string"), RULES).count() == 0
