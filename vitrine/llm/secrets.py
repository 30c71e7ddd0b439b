"""Find credentials in texts and tell live-looking ones from widely copied examples.

Candidates are found by pattern. Their values are then counted over the whole corpus: a value that
appears under many owners is a sample from some documentation, one that a single owner holds looks
live. Only column expressions, joins and aggregations are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.tables import saved, text_id

#: (kind, pattern, group that holds the value, its least length); spans are sorted by start, then in this order.
PATTERNS = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"(?<![0-9a-f])[0-9a-f]{32,}", 0, 32),
]
#: Long strings of mixed letters and digits: reported only if they look live and lie outside other spans.
OPAQUE = ("opaque", r"(?<![A-Za-z0-9+/_=-])(?=[a-z0-9+/_=-]*[A-Z])(?=[A-Z0-9+/_=-]*[a-z])(?=[A-Za-z+/_=-]*[0-9])"
                    r"[A-Za-z0-9+/_=-]{24,}", 0, 24)
#: Most owners of a value that still looks live.
MOST_OWNERS = 2

SPAN = "struct<start: int, place: int, end: int, kind: string, value: bigint>"


def _spans(text: Column, place: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """Where ``pattern`` matches, in code points: the lengths of what lies between matches give the places."""
    between = F.transform(F.split(text, pattern, -1), lambda piece: F.length(piece))
    matches, values = (F.regexp_extract_all(text, F.lit(pattern), F.lit(g)) for g in (0, group))
    steps = F.zip_with(between, F.arrays_zip(matches.alias("all"), values.alias("value")),
                       lambda gap, m: F.struct(gap.alias("gap"), m["all"].alias("all"), m["value"].alias("value")))

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        end = start + F.coalesce(F.length(x["all"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(place).alias("place"), end.alias("end"), F.lit(kind).alias("kind"),
                        F.xxhash64(x["value"]).alias("value"))
        kept = F.when(F.length(x["value"]) >= least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), kept.cast(f"array<{SPAN}>").alias("spans"))

    none = F.array().cast(f"array<{SPAN}>")
    found = F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda s: s["spans"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def find_secrets(docs: DataFrame, repository: Column, owner: Column, id_column: str = "doc_id", text_column: str = "text",
                 most_owners: int = MOST_OWNERS) -> DataFrame:
    """(id, text_id, base, live, spans) for every row of ``docs``; all three are arrays of spans.

    ``base`` are the matches of ``PATTERNS``. ``live`` are the spans whose value at most ``most_owners``
    distinct owners hold, in any number of repositories when it is one owner, else in at most as many
    repositories as twice the owners. ``spans`` are the base spans and the live ones of kind ``opaque``.
    Null and empty texts have no spans; a null owner or repository counts as one of its own.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), text_id(F.col(text_column)).alias("text_id"),
                       F.xxhash64(owner).alias("owner"), F.xxhash64(repository).alias("repository"), text.alias("text"))
    found = [_spans(F.col("text"), place, *pattern) for place, pattern in enumerate(PATTERNS)]
    rows = rows.select("id", "text_id", "owner", "repository", F.sort_array(F.concat(*found)).alias("base"),
                       _spans(F.col("text"), len(PATTERNS), *OPAQUE).alias("opaque"))
    outside = F.filter("opaque", lambda o: ~F.exists("base", lambda b: (b["start"] < o["end"]) & (o["start"] < b["end"])))
    rows = saved(rows.withColumn("opaque", outside), "secrets")

    candidates = rows.select("id", "text_id", "owner", "repository", F.explode(F.concat("base", "opaque")).alias("span"))
    held = (candidates.groupBy(F.col("span.value").alias("value"), "owner", "repository").agg(F.lit(1).alias("one"))
            .groupBy("value", "owner").agg(F.count("*").alias("repositories"))
            .groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories")))
    specific = held.where((F.col("owners") == 1) | (F.col("owners") <= most_owners) & (F.col("repositories") <= 2 * F.col("owners")))
    live = (candidates.join(specific, F.col("span.value") == F.col("value"), "left_semi")
            .groupBy(F.col("id").alias("live_id"), F.col("text_id").alias("live_text"))
            .agg(F.sort_array(F.collect_set("span")).alias("live")))
    joined = rows.join(live, F.col("id").eqNullSafe(F.col("live_id")) & (F.col("text_id") == F.col("live_text")), "left")
    live = F.coalesce("live", F.array().cast(f"array<{SPAN}>"))
    return joined.select("id", "text_id", "base", live.alias("live"), F.sort_array(F.concat(
        "base", F.filter(live, lambda s: s["place"] == len(PATTERNS)))).alias("spans"))


def mask(text: Column, spans: Column, instead: str = "[secret]") -> Column:
    """``text`` with each span replaced; ``spans`` are sorted by start and may overlap."""
    state = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    return F.aggregate(spans, state, lambda s, x: F.when(x["start"] < s["at"], F.struct(
        s["out"].alias("out"), F.greatest(s["at"], x["end"]).alias("at"))).otherwise(F.struct(F.concat(
            s["out"], F.substring(text, s["at"] + 1, x["start"] - s["at"]), F.lit(instead)).alias("out"), x["end"].alias("at"))),
        lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
