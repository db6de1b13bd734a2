"""Find secrets in texts and tell live credentials from copied examples.

Three fixed patterns give the base spans. Every other long token that looks
drawn at random is a candidate, and so is the value of every base span. Web
addresses, file paths, ids in groups, dates and names made of words are none.
The hashes of all candidate values are counted over the whole corpus by distinct
texts (their repositories) and the sources these come from (their owners). A
value is a copied example if many owners hold it, or if it lies in very many
repositories of more than one; others look live, however often one owner repeats
them. Live candidates are added to the base spans, which always stay. Everything
runs as Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotmap.llm.tables import read, stored

#: Kinds in the order in which spans with the same start are listed.
KINDS = ["assign", "access", "hex", "live"]
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = "AKIA[A-Z0-9]{16,}"
HEX = "[0-9a-f]{24,}"
#: A token that stands alone: no part of a path, an address, a number with dots or a query string.
TOKEN = r"(?<![A-Za-z0-9+/_.%@#&?~\\-])(?<![?&][A-Za-z0-9_-]{1,40}=)[A-Za-z0-9][A-Za-z0-9+/_-]{19,}={0,2}(?![A-Za-z0-9+/_=@:%?&-]|\.[A-Za-z0-9])"
#: Places in a token where small letters, capitals and digits change. Drawn characters change about 6 times in 10, words far less.
CHANGE = "(?<=[a-z])[A-Z0-9]|(?<=[A-Z])[a-z0-9]|(?<=[0-9])[A-Za-z]"
LEAST_CHANGES = 0.4
LEAST_VALUE = 6
#: A value is a copied example with this many owners, or with this many repositories of at least two owners.
MANY_OWNERS, MANY_REPOSITORIES = 5, 50
_SPAN = "array<struct<start:int,kind:int,end:int,value:bigint>>"


def _spans(text: Column, kind: str, pattern: str, likely: Column, value_group: int = 0, least: int = 1) -> Column:
    """Spans of all matches whose value has at least ``least`` characters, or none where ``likely`` is false.

    The text between matches and the matches themselves alternate, so a running
    sum of their lengths gives each match's place.
    """
    matches = F.arrays_zip(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)).alias("value"),
        F.split(text, pattern, -1).alias("before"),
    )

    def step(done: Column, match: Column) -> Column:
        start = done.getField("at") + F.length(match.getField("before"))
        end = start + F.length(match.getField("whole"))
        span = F.struct(
            start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"),
            F.xxhash64(match.getField("value")).alias("value"),
        )
        kept = F.when(F.length(match.getField("value")) >= least, F.array(span)).otherwise(F.array().cast(_SPAN))
        return F.struct(F.concat(done.getField("spans"), kept).alias("spans"), F.coalesce(end, done.getField("at")).alias("at"))

    found = F.aggregate(
        F.filter(matches, lambda m: m.getField("whole").isNotNull()),
        F.struct(F.array().cast(_SPAN).alias("spans"), F.lit(0).alias("at")), step, lambda done: done.getField("spans"),
    )
    return F.when(likely, found).otherwise(F.array().cast(_SPAN))


def looks_drawn(token: Column) -> Column:
    """Whether small letters, capitals and digits alternate as if drawn at random, with a long stretch in one piece."""
    plain = F.regexp_replace(token, "[^A-Za-z0-9]", "")
    kinds = token.rlike("^(?=.*[a-z])(?=.*[A-Z]).*[0-9]")
    return kinds & token.rlike("[A-Za-z0-9]{16}") & (F.regexp_count(plain, F.lit(CHANGE)) >= LEAST_CHANGES * F.length(plain))


def find_spans(text: Column) -> tuple[Column, Column]:
    """The base spans of a text and its further candidates (long tokens that stand alone)."""
    base = F.sort_array(F.concat(
        _spans(text, "assign", ASSIGN, text.rlike("(?i)passw|secret|token|api_?key"), 2, LEAST_VALUE),
        _spans(text, "access", ACCESS, F.contains(text, F.lit("AKIA"))),
        _spans(text, "hex", HEX, text.rlike(HEX)),
    ))
    return base, _spans(text, "live", TOKEN, text.rlike(TOKEN))


def _listed(spans: Column) -> Column:
    name = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s.getField("kind") + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s.getField("start"), s.getField("end"))), ",")


def scan_secrets(docs: DataFrame, keys: list[str]) -> DataFrame:
    """One row for each document: ``keys``, its spans and how they are owned.

    ``docs`` needs text and source besides ``keys``. ``base`` and ``found`` are
    arrays of (start, kind, end, value hash) in order, in code points, the end
    exclusive; ``found`` adds live candidates to the base, and ``live`` has those
    of found whose value looks live. ``n_live`` counts
    found spans whose value looks live, ``n_copied`` base spans whose value
    does not. A null text is empty; a null source is an owner of its own.
    Equal texts are one repository with one owner, and each keep a row.
    """
    text = F.coalesce("text", F.lit(""))
    base, tokens = find_spans(text)
    scanned = docs.select(*keys, F.col("source").alias("_owner"), base.alias("base"), tokens.alias("_tokens"), text.alias("_text"))
    apart = lambda t: ~F.exists("base", lambda b: (b.getField("start") < t.getField("end")) & (t.getField("start") < b.getField("end")))
    drawn = lambda t: looks_drawn(F.substring("_text", t.getField("start") + 1, t.getField("end") - t.getField("start")))
    further = F.when(F.size("_tokens") > 0, F.filter("_tokens", lambda t: apart(t) & drawn(t))).otherwise(F.col("_tokens"))
    rows = stored(
        scanned.select(*keys, "_owner", "base", further.alias("further"), F.xxhash64("_text").alias("_repository"), F.monotonically_increasing_id().alias("_row")), "spans"
    )
    seen = rows.select("_row", "_owner", "_repository", F.explode(F.concat("base", "further")).alias("span"))
    repositories = seen.groupBy("span.value", "_repository").agg(F.min("_owner").alias("_owner"))
    per_owner = repositories.groupBy("value", "_owner").agg(F.count(F.lit(1)).alias("repositories"))
    held = per_owner.groupBy("value").agg(F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories"))
    live = (F.col("owners") < MANY_OWNERS) & ((F.col("owners") < 2) | (F.col("repositories") < MANY_REPOSITORIES))
    owned = (
        seen.withColumn("value", F.col("span.value")).join(held, "value").groupBy("_row").agg(
            F.collect_list(F.when(live & (F.col("span.kind") == KINDS.index("live")), F.col("span"))).alias("added"),
            F.collect_list(F.when(live, F.col("span"))).alias("live"),
            F.count_if(live).alias("n_live"),
            F.count_if(~live & (F.col("span.kind") < KINDS.index("live"))).alias("n_copied"),
        )
    )
    return rows.join(owned, "_row", "left").select(
        *keys, "base", F.sort_array(F.concat("base", F.coalesce("added", F.array().cast(_SPAN)))).alias("found"),
        F.sort_array(F.coalesce("live", F.array().cast(_SPAN))).alias("live"), F.coalesce("n_live", F.lit(0)).alias("n_live"), F.coalesce("n_copied", F.lit(0)).alias("n_copied"),
    )


def mask(text: Column, spans: Column, instead: str = "[secret]") -> Column:
    """``text`` with every stretch covered by ``spans`` (in order of start) replaced once."""

    def step(done: Column, s: Column) -> Column:
        at, start, end = done.getField("at"), s.getField("start"), s.getField("end")
        gap = F.substring(text, at + 1, F.greatest(start - at, F.lit(0)))
        new = F.when(start >= at, F.concat(gap, F.lit(instead))).otherwise(F.lit(""))
        return F.struct(F.concat(done.getField("text"), new).alias("text"), F.greatest(at, end).alias("at"))

    done = F.aggregate(
        spans, F.struct(F.lit("").alias("text"), F.lit(0).alias("at")), step,
        lambda done: F.concat(done.getField("text"), F.substring(text, done.getField("at") + 1, F.length(text))),
    )
    return F.when(F.size(spans) > 0, done).otherwise(text)


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with all live secrets masked in ``text`` and ``n_chars`` brought up to date.

    Widely copied examples stay as they are.

    Spans depend only on a document's text, source and the corpus, so they are
    joined back by document id and a digest of the text; equal rows share them.
    """
    keyed = docs.withColumn("_digest", F.unhex(F.md5(F.coalesce("text", F.lit("")))))
    spans = scan_secrets(keyed, ["doc_id", "_digest"]).filter("size(live) > 0").groupBy(
        F.col("doc_id").alias("_id"), F.col("_digest").alias("_text_digest")
    ).agg(F.first("live").alias("_found"))
    joined = keyed.join(spans, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_digest") == F.col("_text_digest")), "left")
    masked = joined.withColumn("text", F.when(F.col("_found").isNull(), F.col("text")).otherwise(mask(F.col("text"), F.col("_found"))))
    n_chars = F.when(F.col("_found").isNull(), F.col("n_chars")).otherwise(F.length("text").cast("long"))
    return masked.withColumn("n_chars", n_chars).select(*docs.columns)


def scan_secrets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Secret spans of every document, with counts by pattern and ownership."""
    found = scan_secrets(read(spark, folder, "documents").select("doc_id", "text", "source"), ["doc_id"])
    number = lambda kind: F.size(F.filter("base", lambda s: s.getField("kind") == KINDS.index(kind))).cast("long")
    return found.select(
        "doc_id", *[number(k).alias(f"n_{k}") for k in KINDS[:3]],
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"), "n_live", "n_copied",
    )
