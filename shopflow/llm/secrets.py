"""Credentials in text: known formats, and strings too random to be words.

Known formats are password-like assignments, cloud access keys and long hex
strings. Beside them, every long run of key characters is a candidate. A window
slides over it while the counts of its characters are kept up to date, which
gives the Shannon entropy of each position in constant time; a candidate is a
secret when its most random window reaches the limit of its character class.
Strings on an allow-list are suppressed. Everything is built from SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Formats: keyword assignments (group 2 is the value), access keys, hex strings.
ASSIGN = (r"((?i)password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
          r"([A-Za-z0-9+/_.=-]+)")
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}"
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"

# Bits per character that a window of WINDOW characters must reach, by class.
# Random strings of that length come to about 3.1 (16 symbols) and 3.9 (64 symbols).
WINDOW = 20
LIMITS = {"hex": 2.7, "mixed": 3.6}

# Matches of a text are placed in blocks of so many.
STEP = 128

# Candidates that are no secrets: hashes of empty input (MD5, SHA-1, SHA-256), and
# strings that spell out the alphabet or the digits.
ALLOWED = (r"^(?:d41d8cd98f00b204e9800998ecf8427e|da39a3ee5e6b4b0d3255bfef95601890afd80709"
           r"|e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
           r"|.*(?:abcdefghij|ABCDEFGHIJ|0123456789).*)$")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), 0)


def running(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Each item of an integer array merged with all items before it.

    ``merge`` must be associative, like a sum or a maximum. An array grows by being
    copied, so the items are run through in blocks of ``STEP``, which are then joined:
    the time stays in line with the number of items.
    """
    def scan(items: Column) -> Column:
        def add(done: Column, item: Column) -> Column:
            last = F.get(done, F.size(done) - 1)
            return F.concat(done, F.array(F.when(last.isNull(), item).otherwise(merge(last, item))))
        return F.aggregate(items, F.array().cast("array<int>"), add)

    def join(blocks: Column) -> Column:
        ends = scan(F.transform(blocks, lambda b: F.element_at(b, -1)))
        return _let(ends, lambda e: F.flatten(F.transform(blocks, lambda block, k: F.when(k == 0, block).otherwise(
            _let(F.get(e, k - 1), lambda before: F.transform(block, lambda x: merge(before, x)))))))

    def blocks(items: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(STEP))
        return F.transform(starts, lambda at: scan(F.slice(items, at, STEP)))

    return _let(values, lambda items: F.when(F.size(items) == 0, items).otherwise(_let(blocks(items), join)))


def _spans(text: Column, pattern: str, kind: str, rank: int) -> Column:
    """Start, end (code points, end exclusive) and text of every match, in order."""
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)

    def placed(pairs: Column) -> Column:
        ends = running(F.transform(pairs, lambda p: F.length(p["gap"]) + F.length(p["hit"])), lambda x, y: x + y)
        return F.transform(F.arrays_zip(pairs.alias("pair"), ends.alias("end")), lambda p: F.struct(
            (p["end"] - F.length(p["pair"]["hit"])).alias("start"), p["end"].alias("end"),
            F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), p["pair"]["hit"].alias("hit")))

    return _let(F.filter(F.arrays_zip(gaps.alias("gap"), hits.alias("hit")), lambda p: p["hit"].isNotNull()), placed)


def _apart(spans: Column) -> Column:
    """``spans``, sorted by start, without the random strings that overlap a known format."""
    def known(name: str, none: int) -> Column:
        return F.transform(spans, lambda s: F.when(s["kind"] != "random", s[name]).otherwise(F.lit(none)))

    ended = running(known("end", 0), F.greatest)
    begins = F.reverse(running(F.reverse(known("start", 2**31 - 1)), F.least))
    rows = F.arrays_zip(spans.alias("span"), ended.alias("ended"), begins.alias("begins"))
    free = F.filter(rows, lambda r: (r["span"]["kind"] != "random")
                    | ((r["ended"] <= r["span"]["start"]) & (r["begins"] >= r["span"]["end"])))
    return F.transform(free, lambda r: r["span"])


def window_entropy(string: Column, window: int = WINDOW) -> Column:
    """Largest Shannon entropy, in bits per character, of any ``window`` characters in a row.

    The number of times that each character stands in the window is carried along: one
    count changes when a character enters and one when another leaves, and with it one
    term of the sum of ``c * log2(c)``. Shorter strings are taken whole; an empty string
    gives 0. The characters must be ASCII, and ``window`` at most 255.
    """
    return _let(F.transform(F.split(string, ""), lambda c: F.ascii(c)),
                lambda codes: F.when(F.length(string) > 0, _code_entropy(codes, window)).otherwise(F.lit(0.0)))


def _code_entropy(codes: Column, window: int) -> Column:
    size = F.least(F.size(codes), F.lit(window))

    def change(code: Column, by: int, full: Column) -> Column:
        return F.struct(code.alias("code"), F.lit(by).alias("by"), full.alias("full"))

    def moves(code: Column, i: Column) -> Column:
        """What leaves the window before ``i``, if it is full, and what enters at ``i``."""
        enters = change(code, 1, i + 1 >= size)
        return F.when(i < size, F.array(enters)).otherwise(F.array(change(F.get(codes, i - size), -1, F.lit(False)), enters))

    def term(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count.cast("double"))).otherwise(F.lit(0.0))

    def shift(done: Column, move: Column) -> Column:
        """``counts`` is a text whose character at a code's place has that code's count as its own code."""
        place = move["code"] + 1

        def counted(count: Column) -> Column:
            after = count + move["by"]
            return _let(done["total"] + term(after) - term(count), lambda total: F.struct(
                total.alias("total"), F.when(move["full"], F.least(done["least"], total)).otherwise(done["least"]).alias("least"),
                F.overlay(done["counts"], F.char(after), place, F.lit(1)).alias("counts")))

        return _let(F.ascii(F.substring(done["counts"], place, F.lit(1))), counted)

    start = F.struct(F.lit(0.0).alias("total"), F.lit(float("inf")).alias("least"), F.lit("\0" * 128).alias("counts"))
    best = F.aggregate(F.flatten(F.transform(codes, moves)), start, shift, lambda done: done["least"])
    return F.log2(size.cast("double")) - best / size


def _random(string: Column) -> Column:
    """Whether a candidate is too random for a name and not on the allow-list."""
    varied = string.rlike("[0-9]") & string.rlike("[A-Za-z]")
    limit = F.when(string.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$"), LIMITS["hex"]).otherwise(LIMITS["mixed"])
    return varied & ~string.rlike(ALLOWED) & (window_entropy(string) >= limit)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` without ``text``, with the secrets found in it.

    ``formats`` holds the spans of known formats (kinds ``assign``, ``access`` and
    ``hex``) and ``secrets`` those and the random strings outside them (kind
    ``random``), each as structs of start, end, rank, kind and hit, by start and then
    kind. Offsets are code points of the whole text. A null text is read as empty and
    holds nothing; columns of ``docs`` with these names are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    kept = [c for c in docs.columns if c not in ("text", "formats", "secrets", "_random")]
    assign = F.filter(_spans(text, ASSIGN, "assign", 0),
                      lambda s: F.length(F.regexp_extract(s["hit"], ASSIGN, 2)) >= 6)
    access = F.filter(_spans(text, ACCESS, "access", 1), lambda s: F.length(s["hit"]) >= 20)
    found = docs.select(
        *kept, F.array_sort(F.concat(assign, access, _spans(text, HEX, "hex", 2))).alias("formats"),
        F.filter(_spans(text, CANDIDATE, "random", 3), lambda s: _random(s["hit"])).alias("_random"))
    both = F.array_sort(F.concat("formats", "_random"))
    return found.select(*kept, "formats", _let(both, _apart).alias("secrets"))


def secret_digest(found: DataFrame) -> DataFrame:
    """Counts by format, a digest of the known formats' spans, and all spans as text."""
    def count(kind: str) -> Column:
        return F.size(F.filter("formats", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(_joined(F.col("formats")), 256).alias("base_sha256"),
                        _joined(F.col("secrets")).alias("spans"))
