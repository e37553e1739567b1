"""Recognise texts that are, as a whole, a known licence.

Texts are brought to a canonical form, and its digest is joined with those of the known
licences.  Built from Spark's own functions only.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words after "copyright" where a line of a licence may break; other words there are a holder's name.
PROSE = ("notices? holders? owners? ownership laws? licen[sc]es? interests? statement disclaimer line permission "
         "patent treaty doctrines and or on in also are if like those the\\W+(?:software|library)").split()
NOTICE = (rf"(?m)^[^\w\n]*(?:copyright\b(?!\W*(?:{'|'.join(PROSE)})\b)"
          r"|\(c\)\s*(?:copyright\b|\d{4})|©).*$")

#: Spellings that the licences' matching guidelines treat as the same, without punctuation.
EQUIVALENT = {"licence": "license", "sub license": "sublicense", "non infringement": "noninfringement",
              "copyright owner": "copyright holder", "favour": "favor", "organisation": "organization",
              "while": "whilst", "acknowledgement": "acknowledgment", "per cent": "percent", "https": "http",
              "modify and or distribute": "modify and distribute", "disclaims": "disclaim"}
#: Remarks and list marks that may be absent.
OPTIONAL = (r"\b(?:all rights reserved |including the next paragraph "
            r"|(?:\d|[abc]|i{1,3}) (?=redistributions |neither the name))")
#: The title of a short licence, up to its first sentence.  It never gives words back ("++"): a text
#: that begins with thousands of such words would overflow the stack.
TITLE = (r"^(?:(?:the|mit|expat|x11|isc|bsd|zero|two|three|[023]|clause|new|revised|modified|simplified|license) )++"
         r"(?=permission |redistribution )")
#: Words that make a condition of what should be a name.
NO_NAMES = ("who whom whose which that this must may shall will would should can could be is are was were been has have "
            "had do does if unless until when where while except only not no but you your they their it pay paid "
            "pays fee fees provided without with under each every any all").split()
#: Names of those who give the licence, between words that stay.
GIVERS = (r"\b(neither the name|software is provided by|in no event shall|as is and) "
          rf"(?:(?!(?:{'|'.join(NO_NAMES)}) )\S+ ){{1,80}}?(contributors may|as is|be liable|disclaim) ")
TERMS_END = "END OF TERMS AND CONDITIONS"


def canonical_text(text: Column) -> Column:
    """Lower case, without copyright notices, short titles and punctuation, in one spelling and spacing.

    A notice is a line that begins with "copyright" and a year, a sign or a name; where its
    holders go on in the next line, that line stays.  Where a licence names those who give it,
    up to 80 words of names are left out; words that add a condition stay.
    """
    text = F.regexp_replace(F.lower(text), NOTICE, " ")
    text = F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))
    for variant, usual in EQUIVALENT.items():
        text = F.regexp_replace(text, rf"\b{variant}", usual)
    text = F.regexp_replace(F.regexp_replace(text, OPTIONAL, ""), TITLE, "")
    return F.regexp_replace(text, GIVERS, "$1 $2 ")


def known_licenses(spark: SparkSession) -> DataFrame:
    """The licence texts that come with the package: ``license_id`` and ``text``.

    A text with advice after its terms comes again without it, with and without the closing line.  Licences that are not in
    the package's folder ``licenses`` are not known.
    """
    texts = [(f.name.removesuffix(".txt"), f.read_text("utf-8"))
             for f in sorted(files("ratewise.llm").joinpath("licenses").iterdir(), key=str)]
    texts += [(name, text.partition(TERMS_END)[0] + end)
              for name, text in texts if TERMS_END in text for end in ("", TERMS_END)]
    return spark.createDataFrame(texts, "license_id string, text string")


def scan_licenses(docs: DataFrame, licenses: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``canonical_sha256`` and ``license_id`` (null: no known licence) to every row.

    Null texts and texts without a letter or digit match nothing.  Of licences with the same
    canonical text, the first by name is reported.  Input columns named like a result column
    are replaced.

    The licences' digests are few and small; they are broadcast, so that no document is shuffled.
    """
    digest = lambda text: F.sha2(F.nullif(canonical_text(text), F.lit("")), 256)
    known = (licenses.select(digest(F.col("text")).alias("canonical_sha256"), "license_id")
             .where("canonical_sha256 is not null")
             .groupBy("canonical_sha256").agg(F.min("license_id").alias("license_id")))
    return (docs.drop("canonical_sha256", "license_id")
            .withColumn("canonical_sha256", digest(F.col(text_col)))
            .join(F.broadcast(known), "canonical_sha256", "left"))
