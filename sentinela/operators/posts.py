"""From raw relay lines to event versions.

The relay delivers text values that normally hold one JSON post and sometimes
several joined by newlines. These operators split them into pieces, parse each
piece against the fixed post schema, set aside what is not a post with a reason,
keep one language, fold reposts onto the original they carry, and flatten the
result into versions of the 19-column event row.

Everything is a narrow, per-row transformation (split, explode, from_json,
struct selection), so it pipelines inside one scan stage with no shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentinela.functions.text import is_blank, lower_tokens, trim_space
from sentinela.schemas import CORRUPT_COLUMN, EVENT_COLUMNS, EVENT_SCHEMA, POST_SCHEMA

SOURCE_TYPE = "twitter"

# Why a piece yields no post.
NOT_JSON = "not_json"
NOT_POST = "not_post"
BAD_TIME = "bad_time"

# What ingest does with a piece.
VERSION = "version"
QUARANTINE = "quarantine"
NOTICE = "notice"

_DIGITS = r"^[0-9]+$"


def read_lines(post_lines: DataFrame) -> DataFrame:
    """One row per newline-separated piece of every value, blanks and '\\r' kept."""
    return post_lines.select(
        F.explode(F.split(F.col("value"), "\n", -1)).alias("line"),
        F.col("received_at"),
    )


def strip_carriage_return(line: Column) -> Column:
    """Drop one trailing '\\r', left by relays that end lines with CRLF."""
    return F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def split_pieces(post_lines: DataFrame) -> DataFrame:
    """Non-blank pieces of every value, each with its row's arrival time."""
    lines = read_lines(post_lines)
    return lines.select(strip_carriage_return(F.col("line")).alias("line"), "received_at").where(
        ~is_blank(F.col("line"))
    )


def _classify(line: Column, post: Column) -> Column:
    ts = post.getField("timestamp_ms")
    return (
        F.when(post.isNull(), F.lit(NOT_JSON))
        .when(post.getField("id").isNull(), F.lit(NOT_POST))
        .when(ts.isNull() | ~ts.rlike(_DIGITS) | ts.try_cast("bigint").isNull(), F.lit(BAD_TIME))
    )


_END = "end of line"


def _read(line: Column) -> Column:
    """A line parsed twice: leniently as a post, and strictly as any JSON, with a mark behind it.

    from_json ignores what follows an object, takes single quotes and turns any value
    into text. The strict parse decides whether the line is one object: only then does
    the mark come second in the array.
    """
    return F.struct(
        line.alias("line"),
        F.from_json(line, POST_SCHEMA, {"columnNameOfCorruptRecord": CORRUPT_COLUMN}).alias("post"),
        F.try_parse_json(F.concat(F.lit("["), line, F.lit(f',"{_END}"]'))).alias("strict"),
    )


def _strings_only(value: Column, kind: T.StructType, strict: Column, path: str = "$[0]") -> Column:
    """The same struct without text that from_json made from numbers, arrays and objects."""
    fields = []
    for field in kind.fields:
        inner, place = value.getField(field.name), f"{path}.{field.name}"
        if isinstance(field.dataType, T.StructType):
            inner = F.when(inner.isNotNull(), _strings_only(inner, field.dataType, strict, place))
        elif isinstance(field.dataType, T.StringType) and field.name != CORRUPT_COLUMN:
            inner = F.when(F.schema_of_variant(F.try_variant_get(strict, place, "variant")) == "STRING", inner)
        fields.append(inner.alias(field.name))
    return F.struct(*fields)


def _checked(cell: Column) -> Column:
    """The line with its post, or with null unless the whole line is one JSON object."""
    line, strict = cell.getField("line"), cell.getField("strict")
    whole = line.rlike(r"^\s*\{") & (F.try_variant_get(strict, "$[1]", "string") == _END)
    return F.struct(line.alias("line"), F.when(whole, _strings_only(cell.getField("post"), POST_SCHEMA, strict)).alias("post"))


def _classified(cell: Column) -> Column:
    reason = _classify(cell.getField("line"), cell.getField("post"))
    return F.struct(cell.getField("line").alias("line"), cell.getField("post").alias("post"), reason.alias("reason"))


def parsed_lines(post_lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Split every value into non-blank pieces and parse each once: line, received_at, post, reason, and `keep`.

    `reason` is null for a post. An object that repeats a key is read with the last value.
    Splitting, parsing and classifying happen inside one generator, and each step reads
    the finished array of the step before, so nothing is parsed twice: neither for later
    filters on `post` or `reason` nor for the checks here.
    """
    post_lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    lines = F.transform(F.split(F.col("value"), "\n", -1), lambda raw: _read(strip_carriage_return(raw)))
    cells = F.transform(F.transform(lines, _checked), _classified)
    parsed = post_lines.select(F.col("received_at"), *keep, F.inline(cells))
    return parsed.where(~is_blank(F.col("line"))).select("line", "received_at", "post", "reason", *keep)


def post_time_ms(post: Column) -> Column:
    return post.getField("timestamp_ms").try_cast("bigint")


def parse_posts(post_lines: DataFrame) -> DataFrame:
    """Every non-blank piece with a post flag and the outer fields a reader checks first."""
    parsed = parsed_lines(post_lines)
    p = F.col("post")
    return parsed.select(
        "line",
        "received_at",
        F.col("reason").isNull().alias("is_post"),
        p.getField("id").alias("id"),
        F.when(p.getField("timestamp_ms").rlike(_DIGITS), post_time_ms(p)).alias("timestamp_ms"),
        p.getField("lang").alias("lang"),
        p.getField("text").alias("text"),
        p.getField("user").getField("id").alias("user_id"),
        p.getField("retweeted_status").getField("id").alias("retweeted_id"),
    )


def quarantine(parsed: DataFrame) -> DataFrame:
    """Pieces that yield no post, with the reason, so bad input never stops ingest."""
    return parsed.where(F.col("reason").isNotNull()).select("line", "received_at", "reason")


def accepted_posts(parsed: DataFrame) -> DataFrame:
    """Pieces that are posts, as (post struct, arrival time)."""
    return parsed.where(F.col("reason").isNull()).select("post", "received_at")


def posts(post_lines: DataFrame) -> DataFrame:
    return accepted_posts(parsed_lines(post_lines))


def filter_language(posts_df: DataFrame, lang: str | None) -> DataFrame:
    """Posts whose outer language equals `lang`; a missing language never matches."""
    if lang is None:
        return posts_df.where(F.lit(False))
    return posts_df.where(F.col("post").getField("lang") == F.lit(lang))


def original_post(post: Column) -> Column:
    """The post a piece is about: the embedded original for a repost, else itself.

    The whole struct is chosen at once, so the author, text and counts of two
    different posts never mix.
    """
    own = F.struct(
        post.getField("id").alias("id"),
        post.getField("text").alias("text"),
        post.getField("lang").alias("lang"),
        post.getField("retweet_count").alias("retweet_count"),
        post.getField("favorite_count").alias("favorite_count"),
        post.getField("user").alias("user"),
    )
    inner = post.getField("retweeted_status")
    return F.when(inner.isNotNull(), inner).otherwise(own)


def unwrap_reposts(posts_df: DataFrame) -> DataFrame:
    """Replace each repost by its original, keeping the repost's own time."""
    p = F.col("post")
    return posts_df.select(
        p.getField("id").alias("outer_id"),
        p.getField("retweeted_status").isNotNull().alias("is_repost"),
        original_post(p).alias("original"),
        post_time_ms(p).alias("timestamp_ms"),
        p.alias("post"),
        "received_at",
    )


def posts_to_events(unwrapped: DataFrame, source_type: str = SOURCE_TYPE, keep: tuple[str, ...] = ()) -> DataFrame:
    """One event version per unwrapped post, in the event table's column order (plus `keep`)."""
    o = F.col("original")
    u = o.getField("user")
    filled = {
        "source_type": F.lit(source_type),
        "source_id": o.getField("id"),
        "sender_id": u.getField("id"),
        "sender_name": u.getField("name"),
        "sender_influence": u.getField("followers_count"),
        "event_desc": o.getField("text"),
        "lang": o.getField("lang"),
        "reference_count": o.getField("retweet_count"),
        "favorite_count": o.getField("favorite_count"),
        "timestamp_ms": F.col("timestamp_ms"),
    }
    cols = [
        (filled[f.name] if f.name in filled else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in EVENT_SCHEMA.fields
    ]
    return unwrapped.select(*cols, *keep)


def staged_pieces(post_lines: DataFrame, lang: str | None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every piece by what ingest does with it (`kind`): event versions, quarantine rows and delete notices.

    One projection over the parsed pieces produces all kinds, so the lines are parsed
    once. A version also holds the id of the post that brought it (`post_id`), a notice
    the id of the deleted post (`deleted_id`). Posts in another language are dropped.
    """
    p = F.col("post")
    deleted = p.getField("delete").getField("status").getField("id")
    accepted = F.col("reason").isNull() & (p.getField("lang") == F.lit(lang))
    kinds = F.array_compact(F.array(
        F.when(F.col("reason").isNotNull(), F.lit(QUARANTINE)).when(accepted, F.lit(VERSION)),
        F.when(deleted.isNotNull(), F.lit(NOTICE)),
    ))
    staged = parsed_lines(post_lines, keep).withColumn("kind", F.explode(kinds))
    unwrapped = staged.select(
        original_post(p).alias("original"), post_time_ms(p).alias("timestamp_ms"), p.getField("id").alias("post_id"),
        deleted.alias("deleted_id"), "line", "received_at", "reason", "kind", *keep,
    )
    rows = posts_to_events(unwrapped, keep=("post_id", "deleted_id", "line", "received_at", "reason", "kind", *keep))

    def only(kind: str, *names: str) -> list[Column]:
        return [F.when(F.col("kind") == F.lit(kind), F.col(name)).alias(name) for name in names]

    return rows.select(
        *only(VERSION, *EVENT_COLUMNS, "post_id"), *only(NOTICE, "deleted_id"),
        *only(QUARANTINE, "line", "received_at", "reason"), "kind", *keep,
    )


def event_versions(post_lines: DataFrame, lang: str | None, source_type: str = SOURCE_TYPE) -> DataFrame:
    """Raw lines to event versions: split, parse, keep `lang`, unwrap, flatten."""
    return posts_to_events(unwrap_reposts(filter_language(posts(post_lines), lang)), source_type)


# White space between the words of a term.
_SPACES = r"[ \t\n\x0B\f\r]+"


def _term_rows(categories: DataFrame) -> DataFrame:
    """Distinct tracked terms: every keyword, trimmed and lower-cased, empties dropped."""
    return (
        categories.select(F.explode(F.split(F.col("keywords"), ",")).alias("k"))
        .select(F.lower(trim_space(F.col("k"))).alias("term"))
        .where(F.col("term") != F.lit(""))
        .distinct()
    )


def tracked_terms(categories: DataFrame, max_terms: int = 100_000) -> list[tuple[str, ...]] | None:
    """The relay's tracked terms as word lists, or None when there are more than `max_terms`."""
    terms = _term_rows(categories).limit(max_terms + 1).collect()
    if len(terms) > max_terms:
        return None
    return sorted({tuple(re.split(_SPACES, r.term)) for r in terms})


def _post_tokens(post: Column) -> Column:
    empty = F.array().cast("array<string>")
    return F.array_union(
        F.coalesce(lower_tokens(post.getField("text")), empty),
        F.coalesce(lower_tokens(post.getField("retweeted_status").getField("text")), empty),
    )


def track_keywords(posts_df: DataFrame, categories: DataFrame, max_inline_terms: int = 100_000) -> DataFrame:
    """Posts mentioning a tracked term: every word of the term is a token of the text
    or of the reposted text, ignoring case.

    A bounded term list is shipped inside the plan. A post's tokens are first reduced
    to the terms' words by a hashed set, and only posts that hold any are tested. A
    larger list is matched exactly by joining each distinct set of tokens to the terms'
    words and keeping the posts that hold every word of some term.
    """
    terms = tracked_terms(categories, max_inline_terms)
    toks = _post_tokens(F.col("post"))
    if terms is not None:
        if not terms:
            return posts_df.where(F.lit(False))
        term_array = F.array(*[F.array(*[F.lit(w) for w in term]) for term in terms])
        known = F.filter(toks, lambda t: t.isin(sorted({w for term in terms for w in term})))

        def holds_a_term(words: Column) -> Column:
            return (F.size(words) > 0) & F.exists(term_array, lambda term: F.forall(term, lambda w: F.array_contains(words, w)))

        # An array of one, so that the words are computed once for all terms.
        return posts_df.where(F.exists(F.array(known), holds_a_term))
    # Posts with the same tokens match alike, so their digest serves as the key.
    keyed = posts_df.withColumn("_tokens", F.sha2(F.array_join(toks, " "), 256))
    words = (
        _term_rows(categories)
        .select("term", F.array_distinct(F.split(F.col("term"), _SPACES)).alias("_words"))
        .select("term", F.size("_words").alias("_n"), F.explode("_words").alias("_word"))
    )
    post_words = keyed.select("_tokens", F.explode(toks).alias("_word")).distinct()
    complete = (
        post_words.join(words, on="_word")
        .groupBy("_tokens", "term", "_n")
        .agg(F.count(F.lit(1)).alias("_hits"))
        .where(F.col("_hits") == F.col("_n"))
        .select("_tokens")
        .distinct()
    )
    return keyed.join(complete, on="_tokens", how="left_semi").drop("_tokens")
