"""Personal data in text, and the terms that give it away.

Mail addresses, IP addresses, card numbers and phone numbers are found by format. A
name, an account or a place beside them may reveal the same person. The corpus tells
which: a term discloses an entity when knowing the term leaves little doubt about the
entity, measured as pointwise mutual information over the entity's own information.
Terms beyond the limit are removed wherever they stand in a text that holds the entity.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_left
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.session import new_work_dir

KINDS = ("email", "ip", "card", "phone")
TERM = "term"
_LOCAL = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"\S+")
_SPAN = "struct<kind:string,start:int,end:int>"


def luhn(digits: str) -> bool:
    """Whether a digit string passes the Luhn check of card numbers."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> list[tuple[int, int]]:
    """Matches from left to right: around each ``@``, the longest local part not yet used."""
    out, free, at = [], 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1)
        if start < at and domain:
            out.append((start, domain.end()))
            free = domain.end()
        else:
            free = at + 1
        at = text.find("@", free)
    return out


def personal_data(text: str | None) -> list[tuple[str, int, int]]:
    """Kind, start and end (code points, end exclusive) of all personal data, by kind and start."""
    if not text:
        return []
    found = [("email", a, b) for a, b in _emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.groups())]
    found += [("card", *m.span()) for m in _CARD.finditer(text)
              if 16 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


def _outside(spans: list[tuple[str, int, int]]) -> Callable[[int, int], bool]:
    """Tells whether a stretch of text is clear of all ``spans``."""
    taken: list[list[int]] = []
    for _, start, end in sorted(spans, key=lambda s: s[1]):
        if taken and start < taken[-1][1]:
            taken[-1][1] = max(end, taken[-1][1])
        else:
            taken.append([start, end])

    def free(start: int, end: int) -> bool:
        last = bisect_left(taken, end, key=lambda t: t[0])
        return last == 0 or taken[last - 1][1] <= start

    return free


def _occurrences(text: str, spans: list[tuple[str, int, int]], terms: set[str]) -> list[tuple[str, int, int]]:
    """Every place of ``terms`` in a text, outside ``spans``."""
    out, free = [], _outside(spans)
    for m in _WORD.finditer(text):
        bare = m[0].strip(string.punctuation)
        if bare.lower() in terms:
            start = m.start() + m[0].find(bare)
            if free(start, start + len(bare)):
                out.append((TERM, start, start + len(bare)))
    return out


def _neighbours(text: str, spans: list[tuple[str, int, int]], reach: int) -> list[dict]:
    """Terms within ``reach`` words of each entity, outside all entities."""
    out, free = [], _outside(spans)
    for kind, start, end in spans:
        before, after = text[max(0, start - 40 * reach):start], text[end:end + 40 * reach]
        near = [m for m in _WORD.finditer(before)][-reach:]
        places = [(m.start() + start - len(before), m[0]) for m in near]
        places += [(m.start() + end, m[0]) for _, m in zip(range(reach), _WORD.finditer(after), strict=False)]
        entity = f"{kind}:{text[start:end].lower()}"
        for at, word in places:
            bare = word.strip(string.punctuation)
            at += word.find(bare)
            if bare and free(at, at + len(bare)):
                out.append({"entity": entity, "term": bare.lower()})
    return out


def find_personal_data(docs: DataFrame, limit: float = 0.8, least: int = 3, reach: int = 5) -> DataFrame:
    """Personal data of every document, and the terms beside it that disclose it.

    ``docs`` has ``doc_id`` and ``text``. Returns ``doc_id``, ``formats`` (spans of the known
    formats) and ``terms`` (spans of disclosing terms), both as structs of kind, start and
    end. A term discloses an entity when it stands within ``reach`` words of it in at least
    ``least`` different surroundings, so that copies of one text do not count, and its
    mutual information with the entity is at least ``limit`` times the entity's own. Counts
    are of documents that hold both anywhere, over the whole table. A disclosing term is
    marked at every place in every document that holds the entity. Every row has a result;
    null texts hold nothing.
    """
    spark, path = docs.sparkSession, new_work_dir(docs.sparkSession, "privacy")

    @F.pandas_udf(f"formats array<{_SPAN}>, near array<struct<entity:string,term:string>>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            spans = personal_data(text)
            rows.append(([dict(zip(("kind", "start", "end"), s, strict=True)) for s in spans],
                         _neighbours(text, spans, reach) if spans else []))
        return pd.DataFrame(rows, columns=["formats", "near"])

    @F.pandas_udf(f"array<{_SPAN}>")
    def places(texts: pd.Series, formats: pd.Series, terms: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in _occurrences(
            text, [(f["kind"], f["start"], f["end"]) for f in spans], set(found))]
            for text, spans, found in zip(texts, formats, terms, strict=True)], dtype=object)

    # Texts that hold an entity are kept beside it, to find terms further away.
    (docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"), scan("text").alias("s"))
     .select("doc_id", "row", "s.*", F.when(F.size("s.formats") > 0, F.col("text")).alias("text")).write.parquet(f"{path}/found"))
    rows = spark.read.parquet(f"{path}/found")
    beside = rows.select("row", F.explode("near").alias("n"), F.xxhash64(F.transform("near", lambda n: n["term"])).alias("around"))
    beside = beside.select("row", "around", "n.*")
    (beside.groupBy("entity", "term").agg(F.countDistinct("around").alias("places"))
     .where(F.col("places") >= least).write.parquet(f"{path}/candidates"))
    # Stored, the candidates have a known size: while they are few, the words of the corpus
    # are matched where they are read, without a shuffle.
    near = spark.read.parquet(f"{path}/candidates").select("entity", "term")
    entity = F.transform("formats", lambda s: F.concat(
        s["kind"], F.lit(":"), F.lower(F.substring(F.col("text"), s["start"] + 1, s["end"] - s["start"]))))
    holders = rows.where("text is not null").select("row", F.explode(F.array_distinct(entity)).alias("entity"))
    entities = holders.groupBy("entity").agg(F.count("*").alias("with_entity"))
    words = F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"[^\s\p{Punct}]+(?:\p{Punct}+[^\s\p{Punct}]+)*"), F.lit(0))))
    terms = (docs.select(words.alias("term")).join(near.select("term").distinct(), "term", "left_semi")
             .groupBy("term").agg(F.count("*").alias("with_term")))
    there = (rows.where("text is not null").select("row", words.alias("term"))
             .join(near.select("term").distinct(), "term", "left_semi"))
    together = holders.join(near, "entity").join(there, ["row", "term"])
    both = together.groupBy("entity", "term").agg(F.count("*").alias("both"))
    total = F.lit(float(rows.count()))
    known = F.log(F.col("both") * total / (F.col("with_term") * F.col("with_entity")))
    disclosing = (both.join(entities, "entity").join(terms, "term")
                  .where((F.col("with_entity") < total) & (known >= limit * F.log(total / F.col("with_entity"))))
                  .select("entity", "term"))
    marked = together.join(disclosing, ["entity", "term"]).groupBy("row").agg(F.collect_set("term").alias("found"))
    spans = (rows.select("row", "text", "formats").join(marked, "row")
             .select("row", places("text", "formats", "found").alias("terms")))
    return (rows.select("doc_id", "row", "formats").join(spans, "row", "left")
            .select("doc_id", "formats", F.coalesce("terms", F.array().cast(f"array<{_SPAN}>")).alias("terms")))


def sanitise(text: str, formats: list[tuple[str, int, int]], terms: list[tuple[str, int, int]]) -> str:
    """``text`` with personal data generalised to its kind and disclosing terms removed."""
    out, at = [], 0
    for kind, start, end in sorted({*formats, *terms}, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], "" if kind == TERM else f"[{kind}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def personal_data_digest(found: DataFrame) -> DataFrame:
    """Counts by format, a digest of the formats' spans, and all spans as text."""
    def joined(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str):
        return F.size(F.filter("formats", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return (found.withColumn("spans", F.concat("formats", "terms"))
            .select("doc_id", *map(count, KINDS), F.sha2(joined("formats"), 256).alias("base_sha256"), joined("spans").alias("spans")))
