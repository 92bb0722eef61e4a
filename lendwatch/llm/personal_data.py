"""Personal data in texts: fixed formats plus identifiers found by their context.

E-mail addresses, IP addresses, card numbers and phone numbers with a valid
format are the seeds. The words in front of them are lexical patterns. A graph
of patterns and the identifier-like tokens that follow them is scored in
rounds: a pattern that nearly always announces one kind labels its remaining
tokens with that kind, and these labels count in the next round, until a round
labels nothing new. All work is DataFrame expressions, joins and aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwatch.llm.components import stored

KINDS = ("email", "ip", "card", "phone")
# The formats, written so that a long text is read once: look-behinds and possessive
# repeats keep the matches of the plain patterns but never retry inside a run.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
IP_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"
TOKEN = r"(?<![^\s\"'<>,;])[^\s\"'<>,;0-9@]*+[0-9@][^\s\"'<>,;]*+"
TOKEN_LENGTH = 5
CONTEXT = r"([^\s]+\s+[^\s]+)[\s\"'<]*$"
CONTEXT_REACH = 64
IDENTIFIER = r"[^\s]*[0-9@][^\s]*"
CONFIDENCE = 0.9
SUPPORT = 10

SPAN = "struct<start: int, stop: int, value: string, before: string>"


def matches(text: Column, pattern: str) -> Column:
    """All matches of a pattern with their place in code points and the end of the text before each."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)

    def end(*parts: Column) -> Column:
        return F.substring(F.concat(*parts), -CONTEXT_REACH, CONTEXT_REACH)

    placed = F.aggregate(
        F.arrays_zip(found.alias("value"), F.slice(gaps, 1, F.size(found)).alias("gap")),
        F.struct(F.lit(0).alias("at"), F.lit("").alias("read"), F.expr(f"cast(array() as array<{SPAN}>)").alias("spans")),
        lambda acc, m: F.struct(
            (acc["at"] + F.length(m["gap"]) + F.length(m["value"])).alias("at"),
            end(acc["read"], m["gap"], m["value"]).alias("read"),
            F.concat(
                acc["spans"],
                F.array(
                    F.struct(
                        (acc["at"] + F.length(m["gap"])).alias("start"),
                        (acc["at"] + F.length(m["gap"]) + F.length(m["value"])).alias("stop"),
                        m["value"].alias("value"),
                        end(acc["read"], m["gap"]).alias("before"),
                    )
                ),
            ).alias("spans"),
        ),
        lambda acc: acc["spans"],
    )
    return F.when(F.size(found) > 0, placed).otherwise(F.expr(f"cast(array() as array<{SPAN}>)"))


def is_valid(kind: str, value: Column) -> Column:
    """Whether a match of a format is data of its kind."""
    if kind == "ip":
        return value.rlike(IP_PARTS)
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "card":
        return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def context(before: Column) -> Column:
    """The last two words of a text, with every identifier-like word as ``0``; empty if there are fewer."""
    return F.regexp_replace(F.lower(F.regexp_extract(before, CONTEXT, 1)), IDENTIFIER, "0")


def as_token(match: Column, kind: Column) -> Column:
    """A match as (context, value, start, stop, kind)."""
    return F.struct(context(match["before"]).alias("context"), F.lower(match["value"]).alias("value"), match["start"].alias("start"), match["stop"].alias("stop"), kind.alias("kind"))


def valid_seeds(kind: str) -> Column:
    """The valid matches in the column named after a kind, as tokens."""
    return F.transform(F.filter(kind, lambda s: is_valid(kind, s["value"])), lambda s: as_token(s, F.lit(KINDS.index(kind))))


def count_of(spans: str, kind: str) -> Column:
    """How many of the spans are of a kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def scan(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per text with its valid spans by format, and its tokens with their context.

    Tokens are the seeds, each as a whole even if it has spaces, and the
    identifier-like words outside them, whose kind is null.
    """
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.xxhash64(text).alias("version"), text.alias("text"))
    rows = rows.select("id", "version", *[matches(F.col("text"), p).alias(k) for k, p in FORMATS.items()], matches(F.col("text"), TOKEN).alias("tokens"))
    rows = rows.select("id", "version", F.concat(*[valid_seeds(k) for k in KINDS]).alias("seeds"), "tokens")
    spans = F.transform("seeds", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["stop"].alias("stop")))
    others = F.filter("tokens", lambda t: (F.length(t["value"]) >= TOKEN_LENGTH) & ~F.exists("seeds", lambda s: (s["start"] < t["stop"]) & (s["stop"] > t["start"])))
    tokens = F.concat("seeds", F.transform(others, lambda t: as_token(t, F.lit(None).cast("int"))))
    return rows.select("id", "version", spans.alias("spans"), F.filter(tokens, lambda t: t["context"] != "").alias("tokens"))


def bootstrap(tokens: DataFrame, confidence: float = CONFIDENCE, support: int = SUPPORT) -> DataFrame:
    """Kinds of tokens by context: columns ``context`` and ``kind`` of the patterns to trust.

    ``tokens`` has ``context``, ``value`` and ``kind`` (null if unknown). In each
    round a pattern's confidence in a kind is the share of its different values
    known to be of that kind. Patterns with enough values and confidence are
    trusted; their unknown values take the kind, wherever they stand. The rounds
    end when no trusted pattern has an unknown value left: the next round would
    trust the same patterns.
    """
    edges = stored(tokens.groupBy("context", "value").agg(F.min("kind").alias("kind")))
    while True:
        counts = edges.groupBy("context", "kind").agg(F.count("*").alias("n"))
        totals = counts.groupBy("context").agg(F.sum("n").alias("total"), F.max(F.when(F.col("kind").isNotNull(), F.struct("n", "kind"))).alias("best"))
        trusted = stored(totals.where((F.col("best.n") >= support) & (F.col("best.n") >= confidence * F.col("total"))).select("context", "best.kind"))
        learned = stored(edges.where("kind is null").select("context", "value").join(trusted, "context").groupBy("value").agg(F.min("kind").alias("learned")))
        if learned.isEmpty():
            return trusted
        edges = stored(edges.join(learned, "value", "left").select("context", "value", F.coalesce("kind", "learned").alias("kind")))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data of every text: the id, ``version`` (a hash of the text), ``base`` and ``spans``.

    Both are arrays of (kind index in ``KINDS``, start, stop) in code points,
    stop exclusive, sorted by kind and start. ``base`` holds the seeds, that is
    what has a valid format; ``spans`` also what trusted patterns added outside
    the seeds. There is one row per input row. Null and empty texts have no
    spans. Null ids are kept; repeated rows and ids are treated row by row.
    """
    rows = stored(scan(docs, id_col, text_col))
    tokens = rows.select("id", "version", F.explode("tokens").alias("t")).select("id", "version", "t.*")
    trusted = bootstrap(tokens)
    more = (
        tokens.where("kind is null")
        .drop("kind")
        .join(trusted, "context")
        .groupBy("id", "version")
        .agg(F.collect_set(F.struct("kind", "start", "stop")).alias("more"))
        .select(F.col("id").alias("found_id"), F.col("version").alias("found_version"), "more")
    )
    joined = rows.join(more, rows.id.eqNullSafe(more.found_id) & (F.col("version") == F.col("found_version")), "left")
    return joined.select(
        F.col("id").alias(id_col),
        "version",
        F.array_sort("spans").alias("base"),
        F.array_sort(F.when(F.col("more").isNull(), F.col("spans")).otherwise(F.concat("spans", "more"))).alias("spans"),
    )


def listing(spans: Column) -> Column:
    """Spans as ``kind:start:end`` joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"].cast("string"), s["stop"].cast("string"))), ",")


def mask_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in brackets, for example ``[email]``.

    All rows and columns stay; texts without personal data are unchanged, and
    null texts stay null. Overlapping spans are replaced as one, named after
    the first.
    """
    found = find_personal_data(docs, id_col, text_col).where(F.size("spans") > 0)
    found = found.groupBy(F.col(id_col).alias("found_id"), F.col("version").alias("found_version")).agg(F.first("spans").alias("found_spans"))
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    text = F.col(f"row.`{text_col}`")
    joined = row.join(found, F.col(f"row.`{id_col}`").eqNullSafe(F.col("found_id")) & (F.xxhash64(F.coalesce(text.cast("string"), F.lit(""))) == F.col("found_version")), "left")
    by_start = F.array_sort(F.transform("found_spans", lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"), s["kind"].alias("kind"))))
    names = F.array(*[F.lit(f"[{k}]") for k in KINDS])
    masked = F.aggregate(
        by_start,
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda acc, s: F.struct(
            F.greatest(acc["at"], s["stop"]).alias("at"),
            F.when(s["start"] >= acc["at"], F.concat(acc["out"], F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), names[s["kind"]])).otherwise(acc["out"]).alias("out"),
        ),
        lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text))),
    )
    return joined.select(*[F.when(F.col("found_spans").isNull(), text).otherwise(masked).alias(c) if c == text_col else F.col(f"row.`{c}`").alias(c) for c in docs.columns])


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the spans found by format, and all spans."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    counts = [count_of("base", k).alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(listing(F.col("base")), 256).alias("base_sha256"), listing(F.col("spans")).alias("spans"))
