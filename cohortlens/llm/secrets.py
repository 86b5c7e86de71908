"""Find credentials in texts and tell live-looking ones from copied examples.

A pattern alone cannot tell a leaked key from the sample key of a tutorial.
How a value is spread can: a sample key turns up at many unrelated owners,
a real one stays with its owner, however often that owner repeats it. Every
candidate value is therefore counted over the whole corpus by distinct owners,
and by distinct repositories where the texts have any.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.corpus import read_corpus
from cohortlens.sources.storage import cut_lineage

#: Kind, pattern, the group that holds the secret itself, and its least length.
#: A run that is too short for ``{n,}`` has no long enough run inside it either.
BASE_KINDS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
#: Long strings that mix digits, capitals and small letters; secrets only if their spread says so.
MIXED_KEY = ("key", r"[A-Za-z0-9+/_-]{20,}+", 0, 20)

SPAN = "struct<start:int,rank:int,kind:string,end:int,value:bigint>"
REDACTED = "[SECRET]"


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _fold(items: Column, start: Column, step: Callable[[Column, Column], Column]) -> Column:
    """What ``step(place, item)`` appends for all ``items``, where a place moves along from item to item.

    ``step`` returns the next place and a list. Appending to one list
    copies it each time, so items are taken in groups of about the root of
    their number, and a text with many matches costs little more for each.
    """
    def group(done: Column, chunk: Column) -> Column:
        def one(inner: Column, item: Column) -> Column:
            return _named(step(inner["at"], item), lambda new: F.struct(
                new["at"].alias("at"), F.concat(inner["out"], new["out"]).alias("out")))

        empty = F.struct(done["at"].alias("at"), F.slice(done["out"], 1, 0).alias("out"))
        return _named(F.aggregate(chunk, empty, one), lambda new: F.struct(
            new["at"].alias("at"), F.concat(done["out"], new["out"]).alias("out")))

    def chunks(all_items: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(all_items))).cast("int")
        return F.transform(F.sequence(F.lit(1), F.size(all_items), width), lambda low: F.slice(all_items, low, width))

    return F.aggregate(_named(items, chunks), start, group)


def _matches(text: Column, rank: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """All matches of one kind with their places in code points.

    Splitting at the pattern gives the text between matches, so a match
    starts after all gaps and matches before it.
    """
    parts = F.arrays_zip(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)))
    none = F.array().cast(f"array<{SPAN}>")

    def step(at: Column, part: Column) -> Column:
        start = at + F.char_length(part["0"])
        end = start + F.char_length(F.coalesce(part["1"], F.lit("")))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"),
                        F.xxhash64(part["2"]).alias("value"))
        kept = F.char_length(part["2"]) >= least
        if kind == MIXED_KEY[0]:
            kept &= part["2"].rlike("[0-9]") & part["2"].rlike("[A-Z]") & part["2"].rlike("[a-z]")
        return F.struct(end.alias("at"), F.when(kept, F.array(span)).otherwise(none).alias("out"))

    start = F.struct(F.lit(0).alias("at"), none.alias("out"))
    return F.when(text.rlike(pattern), _fold(parts, start, step)["out"]).otherwise(none)


def candidate_spans(text: Column) -> Column:
    """Every candidate of every kind, by place and then kind; null text has none."""
    text = F.coalesce(text, F.lit(""))
    kinds = [*BASE_KINDS, MIXED_KEY]
    return F.array_sort(F.concat(*(_matches(text, rank, *kind) for rank, kind in enumerate(kinds))))


def find_secrets(spark: SparkSession, documents: DataFrame, repository: str | None = None, owner: str = "source",
                 most_owners: int = 2, most_repositories: int = 20) -> DataFrame:
    """The candidates of each row of ``documents`` with the verdict on each.

    Returns doc_id, text_key and ``secrets``: spans with ``live``, true if the
    value is seen at no more than ``most_owners`` owners and, if a column
    ``repository`` is named, no more than ``most_repositories`` of its values.
    A null owner or repository counts as none, so a value without any is live. Rows that repeat an id and a text
    are returned once; a null doc_id is an id like any other. Values are
    carried as hashes only, so no secret is written to storage.
    """
    found = cut_lineage(spark, documents.select(
        "doc_id", F.xxhash64("text").alias("text_key"), (F.col(repository) if repository else F.lit(None).cast("string")).alias("repository"),
        F.col(owner).alias("owner"), candidate_spans(F.col("text")).alias("spans")), "secret-candidates")
    each = found.where(F.size("spans") > 0).select("doc_id", "text_key", "repository", "owner",
                                                   F.explode("spans").alias("span"))
    spread = each.groupBy(F.col("span.value").alias("value")).agg(
        F.count_distinct("owner").alias("owners"), F.count_distinct("repository").alias("repositories"))
    live = (F.col("owners") <= most_owners) & (F.col("repositories") <= most_repositories)
    judged = (each.join(spread, F.col("span.value") == F.col("value"))
              .groupBy("doc_id", "text_key")
              .agg(F.array_sort(F.collect_set(F.struct("span.*", live.alias("live")))).alias("judged")))
    rows = found.select("doc_id", "text_key").distinct()
    same = rows["doc_id"].eqNullSafe(judged["doc_id"]) & (rows["text_key"] == judged["text_key"])
    return rows.join(judged, same, "left").select(
        rows["doc_id"], rows["text_key"],
        F.coalesce("judged", F.array().cast(f"array<{SPAN[:-1]},live:boolean>>")).alias("secrets"))


def _is_base(span: Column) -> Column:
    return span["rank"] < len(BASE_KINDS)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _without(text: Column, spans: Column) -> Column:
    """``text`` with a marker in place of each of ``spans``, which are in order; of overlapping ones the first counts.

    Four bytes a code point make every place in the text equally quick to reach.
    """
    def cut(wide: Column) -> Column:
        def part(low: Column, high: Column) -> Column:
            # The blank in front keeps a byte order mark from being taken as one.
            piece = F.concat(F.encode(F.lit(" "), "UTF-32"), F.substring(wide, low * 4 + 1, (high - low) * 4))
            return F.substring(F.decode(piece, "UTF-32"), F.lit(2), high - low)

        def step(at: Column, span: Column) -> Column:
            fresh = F.when(span["start"] >= at, F.array(part(at, span["start"]), F.lit(REDACTED))).otherwise(none)
            return F.struct(F.greatest(at, span["end"]).alias("at"), fresh.alias("out"))

        none = F.array().cast("array<string>")
        end = (F.length(wide) / 4).cast("int")
        return _named(_fold(spans, F.struct(F.lit(0).alias("at"), none.alias("out")), step),
                      lambda done: F.concat(F.array_join(done["out"], ""), part(done["at"], end)))

    return _named(F.encode(text, "UTF-32"), cut)


def redact_secrets(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Replace live-looking credentials by a marker; copied examples and all other text stay.

    Every row is kept, with ``n_chars`` of changed texts counted anew.
    """
    columns = documents.columns
    leaks = find_secrets(spark, documents).select(
        F.col("doc_id").alias("leak_id"), F.col("text_key").alias("leak_key"),
        F.filter("secrets", lambda s: s["live"]).alias("leaks")).where(F.size("leaks") > 0)
    text = documents["text"]
    clean = _without(text, leaks["leaks"])
    untouched = leaks["leaks"].isNull()
    same = documents["doc_id"].eqNullSafe(leaks["leak_id"]) & (F.xxhash64(text) == leaks["leak_key"])
    changed = {"text": F.when(untouched, text).otherwise(clean)}
    if "n_chars" in columns:
        count = F.when(untouched, documents["n_chars"]).otherwise(F.char_length(clean))
        changed["n_chars"] = count.cast(documents.schema["n_chars"].dataType)
    return documents.join(leaks, same, "left").select(*(changed.get(c, documents[c]).alias(c) for c in columns))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts by kind, places, and how many look live."""
    found = find_secrets(spark, read_corpus(spark, tables_dir, "documents"))
    secrets = F.col("secrets")

    def count(kind: str) -> Column:
        return F.size(F.filter(secrets, lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id", *(count(kind[0]).alias(f"n_{kind[0]}") for kind in BASE_KINDS),
        F.sha2(_listed(F.filter(secrets, _is_base)), 256).alias("base_sha256"),
        _listed(F.filter(secrets, lambda s: _is_base(s) | s["live"])).alias("spans"),
        F.size(F.filter(secrets, lambda s: s["live"])).cast("long").alias("n_live"))
