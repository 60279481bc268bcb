"""Reconstruct conversation threads from messages that quote each other, such as emails or posts.

Lines are grouped by quote depth (the number of ``>`` markers) and split into sentences, so a quote
still matches after being rewrapped or truncated. Normalised sentences are hashed and joined to
their source text. If several messages contain that text, nested quotes disambiguate them, and any
remaining duplicates are matched to their replies one to one. A message's parent is the best match
at its shallowest matched depth, and replies are ordered by pointer doubling. Only DataFrame
functions are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketcover.errors import require_at_least
from basketcover.operators.skew import (
    BY_PARTITION,
    group_sizes,
    join_lookup,
    salted_join,
)
from basketcover.runtime import materialize, union_all

MIN_QUOTED_CHARS = 8
MAX_TURNS = 256
TURN_TEMPLATE = "<|%s|>\n%s<|end|>\n"
DEFAULT_ROLE = "user"

QUOTE_PREFIX_PATTERN = r"^[ \t>]*"
# Matches an attribution line that introduces a quote, such as "On Monday, Ann wrote:".
ATTRIBUTION_PATTERN = (
    r"(?md)^[^\n]{0,200}\b(?:wrote|writes|schrieb|a écrit ?|escribió):[ \t]*\n(?=\s*>)"
)
# Patterns for whitespace other than a single space, and for text between sentence terminators.
IRREGULAR_SPACE = r"[\t-\r]\s*| \s+"
SENTENCE = "[^.!? ][^.!?]*"


def thread_messages(
    messages: DataFrame, min_quoted_chars: int = MIN_QUOTED_CHARS
) -> DataFrame:
    """Assign each message a position in a conversation and strip quotes from its ``text``.

    The input has ``message_id``, ``sent_at``, ``role`` and ``text``; other columns are ignored. The
    result adds ``parent_id``, ``conversation_id`` and a zero-based ``turn``. A parent always
    precedes its reply, ordered by ``sent_at`` (nulls first) and then by id, and at least
    ``min_quoted_chars`` of it must be quoted. A shorter quote is accepted if a nested quote
    confirms it. It is also accepted if it covers the parent's full text, unless several messages
    share that text and a nested quote matches none of them.

    Ties between different texts go to the later one. Among messages with the same text, the
    candidates are those whose own quotes match the most nested levels; the earliest candidate
    without a reply is chosen, falling back to the earliest overall. The first reply to a message
    continues its conversation, and any other reply starts a new one. A conversation's id is the id
    of its first message.

    Texts are not truncated, and null is treated as empty. Duplicate ids keep the earliest row. A
    row with a null id is never a parent or a reply and gets a null ``conversation_id``. Empty input
    returns an empty result.
    """
    input_df = messages.select("message_id", "sent_at", "role", "text")
    parsed = materialize(_parse_messages(input_df))
    deduped = _deduplicate_messages(parsed.filter("message_id IS NOT NULL"))
    parents = materialize(_find_parents(deduped, min_quoted_chars))
    positions = parents.drop("sent_at").join(
        _order_replies(parents), "message_id", "left"
    )
    threaded = deduped.join(positions, "message_id", "left")
    return threaded.unionByName(parsed.filter("message_id IS NULL"), True).selectExpr(
        "message_id",
        "parent_id",
        "coalesce(head_id, message_id) AS conversation_id",
        "zeroifnull(turn) AS turn",
        "sent_at",
        "role",
        "text",
    )


def format_chats(
    threaded: DataFrame, template: str = TURN_TEMPLATE, max_turns: int = MAX_TURNS
) -> DataFrame:
    """Return one row per conversation with ``messages`` in reply order and the rendered ``chat``.

    A conversation longer than ``max_turns`` is split into multiple rows, numbered by ``part``.
    ``template`` is formatted with the role (``user`` if null) and the text. Each message with a
    null ``conversation_id`` gets its own row.
    """
    require_at_least(1, max_turns=max_turns)
    message = F.struct("turn", "message_id", "parent_id", "role", "text")
    parts = threaded.withColumn("part", F.expr(f"turn div {max_turns}"))
    grouped = (
        parts.filter("conversation_id IS NOT NULL")
        .groupBy("conversation_id", "part")
        .agg(F.sort_array(F.collect_list(message)).alias("messages"))
    )
    unthreaded = parts.filter("conversation_id IS NULL")
    chats = grouped.union(
        unthreaded.select("conversation_id", "part", F.array(message))
    )

    def render_turn(msg: Column) -> Column:
        return F.format_string(
            template, F.coalesce(msg["role"], F.lit(DEFAULT_ROLE)), msg["text"]
        )

    return chats.withColumn(
        "chat", F.array_join(F.transform("messages", render_turn), "")
    )


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Strip quotes from ``text`` and add ``passages``: each sentence's depth, hash and length."""

    def get_quote_depth(line: Column) -> Column:
        return F.length(
            F.translate(F.regexp_extract(line, QUOTE_PREFIX_PATTERN, 0), " \t", "")
        )

    def extract_passages(block: Column) -> Column:
        def to_struct(passage: Column) -> Column:
            return F.struct(
                block["depth"].alias("depth"),
                F.xxhash64(passage).alias("passage"),
                F.length(passage).alias("chars"),
            )

        paragraphs = F.replace(F.lower(block["body"]), F.lit("\n\n"), F.lit("."))
        normalised = F.regexp_replace(paragraphs, IRREGULAR_SPACE, " ")
        sentences = F.regexp_extract_all(normalised, F.lit(SENTENCE), 0)
        return F.array_distinct(F.transform(sentences, lambda s: to_struct(F.rtrim(s))))

    text = F.replace(F.coalesce("text", F.lit("")), F.lit("\r\n"), F.lit("\n"))
    without_attribution = F.regexp_replace(text, ATTRIBUTION_PATTERN, "")
    text = F.when(F.col("text").contains(":"), without_attribution).otherwise(text)
    starts_sql = (
        "filter(sequence(0, size(lines) - 1), n -> n = 0 OR depths[n] != depths[n - 1])"
    )
    blocks_sql = r"""transform(starts, (start, i) -> named_struct(
        'depth', depths[start],
        'body', array_join(transform(
            sequence(start, coalesce(get(starts, i + 1), size(lines)) - 1),
            n -> rtrim(if(depths[n] > 0, trim(LEADING ' \t>' FROM lines[n]), lines[n]))
        ), '\n')))"""
    unquoted_text = F.array_join(
        F.expr("filter(blocks, block -> block.depth = 0).body"), "\n"
    )
    return (
        messages.withColumn("lines", F.split(text, "\n"))
        .withColumn("depths", F.transform("lines", get_quote_depth))
        .withColumn("starts", F.expr(starts_sql))
        .withColumn("blocks", F.expr(blocks_sql))
        .select(
            "message_id",
            "sent_at",
            "role",
            F.btrim(unquoted_text, F.lit(" \t\n")).alias("text"),
            F.flatten(F.transform("blocks", extract_passages)).alias("passages"),
        )
    )


def _deduplicate_messages(parsed: DataFrame) -> DataFrame:
    """Keep the earliest row per ``message_id``, shuffling only rows with duplicate ids."""
    duplicate_counts = materialize(
        group_sizes(parsed, ["message_id"]).filter("size > 1")
    )
    if duplicate_counts.isEmpty():
        return parsed
    unique_rows, duplicate_rows = (
        join_lookup(
            parsed,
            duplicate_counts,
            ["message_id"],
            how,
            duplicate_counts,
            BY_PARTITION,
        )
        for how in ("left_anti", "left_semi")
    )
    earliest = duplicate_rows.groupBy("message_id").agg(
        F.min(F.struct("*")).alias("row")
    )
    return materialize(unique_rows.union(earliest.select("row.*")))


def _find_parents(parsed: DataFrame, min_quoted_chars: int) -> DataFrame:
    """Return ``message_id``, ``sent_at`` and ``parent_id`` for each reply."""
    passages = _explode_passages(parsed)
    shallowest_match = F.expr(
        "get(filter(levels, level -> level.original IS NOT NULL), 0)"
    )
    quote_levels = materialize(
        _resolve_quote_levels(passages, min_quoted_chars)
    ).withColumn("nearest", shallowest_match)
    is_unambiguous = F.expr("nearest.enough AND nearest.sole_writer")
    links = quote_levels.filter(is_unambiguous).select("message", "nearest.original")
    if not (ambiguous := quote_levels.filter(~is_unambiguous)).isEmpty():
        reply_keys, candidates = _match_contexts(ambiguous, quote_levels, passages)
        unanswered = candidates.join(
            links.select("original").distinct(), "original", "left_anti"
        )
        matched = reply_keys.join(
            _match_one_to_one(reply_keys, unanswered), "message", "left"
        )
        links = links.union(
            matched.selectExpr("message", "coalesce(original, first_writer)")
        )
    return links.selectExpr("message.*", "original.message_id AS parent_id")


def _explode_passages(parsed: DataFrame) -> DataFrame:
    """Explode messages into one row per sentence, plus one ``whole`` row per quote depth.

    ``wording`` is the hash of the message's unquoted text.
    """
    whole_passages_sql = """transform(
        transform(array_distinct(passages.depth),
            depth -> array_distinct(filter(passages, one -> one.depth = depth))),
        level -> named_struct(
            'depth', level[0].depth,
            'passage', xxhash64(level.passage),
            'chars', aggregate(level.chars, 0, (total, chars) -> total + chars)))"""
    return (
        parsed.withColumn("wholes", F.expr(whole_passages_sql))
        .selectExpr(
            "struct(sent_at, message_id) AS message",
            "get(filter(wholes, one -> one.depth = 0), 0).passage AS wording",
            "size(wholes) AS n_wholes",
            "array_max(wholes.depth) AS deepest",
            "concat(wholes, passages) AS passages",
        )
        .selectExpr("*", "posexplode_outer(passages) AS (place, one)")
        .filter("place IS NOT NULL")
        .selectExpr(
            "message", "wording", "deepest", "one.*", "place < n_wholes AS whole"
        )
    )


def _resolve_quote_levels(passages: DataFrame, min_quoted_chars: int) -> DataFrame:
    """Return each quoting ``message`` with ``levels``, the ``wording`` it quotes at each depth.

    A truncated quote takes the ``wording`` of its most likely ``original``. Each passage's vote is
    its length divided by the number of messages that wrote it, which downweights boilerplate.
    """
    passage_sources = materialize(
        passages.groupBy("passage")
        .agg(
            F.expr("min(if(depth = 0, struct(message, wording), NULL)) AS earliest"),
            F.expr("count_if(depth = 0) AS writers"),
            F.expr("count_if(depth > 0) AS size"),
        )
        .filter("writers > 0 AND size > 0")
    )
    quoted_passages = passages.filter("depth > 0").drop("wording")
    chars_sql = "coalesce(max(if(whole, chars, NULL)), sum(chars))"
    is_sufficient_sql = f"{chars_sql} >= {min_quoted_chars} OR any(whole AND (writers = 1 OR depth = deepest))"
    best_match_sql = """max_by(struct(wording, original, enough, sole_writer),
        struct(original IS NOT NULL, whole, enough, votes, original)) AS best"""
    level_sql = "struct(depth, rarest.passage AS rarest, best.*)"
    return (
        salted_join(
            quoted_passages, passage_sources, ["passage"], passage_sources, "left"
        )
        .withColumn(
            "original", F.expr("if(earliest.message < message, earliest.message, NULL)")
        )
        .filter("whole OR original IS NOT NULL")
        .repartition("message")
        .groupBy("message", "depth", "original")
        .agg(
            F.expr("min(if(original IS NULL, passage, earliest.wording)) AS wording"),
            F.expr("any(whole) AS whole"),
            F.expr(f"original IS NOT NULL AND ({is_sufficient_sql}) AS enough"),
            F.expr("sum(chars * 1000L div writers) AS votes"),
            F.expr("min(if(whole, NULL, struct(writers, -chars, passage))) AS rarest"),
        )
        .withColumn("sole_writer", F.expr("rarest.writers <=> 1"))
        .groupBy("message", "depth")
        .agg(F.expr(best_match_sql), F.min("rarest").alias("rarest"))
        .selectExpr("message", f"{level_sql} AS level")
        .groupBy("message")
        .agg(F.sort_array(F.collect_list("level")).alias("levels"))
    )


def _match_contexts(
    replies: DataFrame, quote_levels: DataFrame, passages: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the best join ``key`` per reply, and all keys of each candidate ``original``.

    A key hashes a ``wording``, or the rarest quoted sentence, together with the ``wording`` values
    nested below it. Each reply takes the strongest key it shares with an earlier message, at the
    shallowest depth that has one.
    """

    def add_join_keys(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("nested", F.expr("explode(sequence(0, size(context)))"))
            .filter("whole OR nested > 0")
            .withColumn("key", F.expr("xxhash64(passage, slice(context, 1, nested))"))
            .withColumn("strength", F.struct("nested", "whole"))
        )

    num_levels_sql = (
        "int(coalesce(nullif(array_position(levels.enough, true), 0), size(levels)))"
    )
    reply_quotes = materialize(
        replies.selectExpr(
            "*", f"posexplode(slice(levels, 1, {num_levels_sql})) AS (place, level)"
        )
        .filter("level.original IS NOT NULL")
        .selectExpr(
            "message",
            "place",
            "level.enough",
            "slice(levels.wording, place + 2, size(levels)) AS context",
            "stack(2, level.wording, true, level.rarest, false) AS (passage, whole)",
        )
    )
    quoted_hashes = materialize(reply_quotes.select("passage").distinct())
    sources = (
        join_lookup(
            passages.filter("depth = 0"), quoted_hashes, ["passage"], "left_semi"
        )
        .join(
            quote_levels.selectExpr("message", "levels.wording AS context"),
            "message",
            "left",
        )
        .withColumn("context", F.expr("coalesce(context, array())"))
    )
    candidates = materialize(
        add_join_keys(sources).selectExpr("key", "strength", "message AS original")
    )
    earliest_by_key = materialize(
        candidates.groupBy("key").agg(F.min("original").alias("first_writer"))
    )
    reply_keys = (
        join_lookup(add_join_keys(reply_quotes), earliest_by_key, ["key"])
        .filter("first_writer < message AND (enough OR nested > 0)")
        .groupBy("message")
        .agg(
            F.expr(
                "max_by(struct(key, first_writer), struct(-place, strength)) AS best"
            )
        )
    )
    return materialize(reply_keys.select("message", "best.*")), candidates


def _match_one_to_one(reply_keys: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return one-to-one pairs of ``message`` and ``original``.

    An original matched under several keys goes to the strongest match; the other replies retry.
    """
    pairs = []
    while True:
        matches = materialize(
            _match_by_rank(reply_keys, candidates)
            .groupBy("original")
            .agg(
                F.expr("max_by(message, struct(strength, key)) AS message"),
                F.count("*").alias("draws"),
            )
        )
        pairs.append(matches.drop("draws"))
        if matches.filter("draws > 1").isEmpty():
            return union_all(pairs)
        reply_keys = materialize(reply_keys.join(matches, "message", "left_anti"))
        candidates = materialize(candidates.join(matches, "original", "left_anti"))


def _match_by_rank(reply_keys: DataFrame, candidates: DataFrame) -> DataFrame:
    """Per ``key``, match each ``message`` in order to the first unmatched ``original`` before it.

    The n-th reply gets the n-th candidate, skipping replies that had none available. The number
    skipped is the running maximum of replies minus candidates. Running totals are computed within
    range partitions and then offset by earlier partitions, so no task has to hold an entire key.
    """
    sort_cols = ["message", "is_copy"]
    events = candidates.selectExpr(
        "key", "original AS message", "true AS is_copy", "strength"
    ).union(reply_keys.selectExpr("key", "message", "false", "NULL"))
    partitioned = materialize(events).repartitionByRange("key", *sort_cols)
    running_window = Window.partitionBy("key", "part").orderBy(*sort_cols)
    running_counts = materialize(
        materialize(partitioned.withColumn("part", F.spark_partition_id()))
        .withColumn("copies", F.count_if("is_copy").over(running_window))
        .withColumn("replies", F.count_if(~F.col("is_copy")).over(running_window))
        .withColumn("lead", F.max(F.expr("replies - copies")).over(running_window))
    )
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    excess_replies = F.expr("lead + replies_before - copies_before")
    partition_offsets = (
        running_counts.groupBy("key", "part")
        .agg(*[F.max(name).alias(name) for name in ("copies", "replies", "lead")])
        .withColumn(
            "copies_before", F.zeroifnull(F.sum("copies").over(preceding_window))
        )
        .withColumn(
            "replies_before", F.zeroifnull(F.sum("replies").over(preceding_window))
        )
        .withColumn("lead_before", F.max(excess_replies).over(preceding_window))
        .drop("copies", "replies", "lead")
    )
    reply_rank = F.expr("replies_before + replies") - F.greatest(
        excess_replies, "lead_before", F.lit(0)
    )
    rank = F.when(F.col("is_copy"), F.expr("copies_before + copies")).otherwise(
        reply_rank
    )
    return (
        running_counts.join(partition_offsets, ["key", "part"])
        .groupBy("key", rank.alias("rank"))
        .agg(
            F.expr("min(if(is_copy, message, NULL)) AS original"),
            F.expr("min(if(is_copy, NULL, message)) AS message"),
            F.max("strength").alias("strength"),
        )
        .filter("original IS NOT NULL AND message IS NOT NULL")
    )


def _order_replies(parents: DataFrame) -> DataFrame:
    """Return ``message_id``, ``head_id`` and ``turn`` for replies that continue a conversation.

    These replies form linear chains, so no two active pointers share a join key. Each iteration
    doubles the distance covered by pointers that have not yet reached the head of their chain.
    """
    first_reply = F.expr(
        "min_by(message_id, struct(sent_at, message_id)) AS message_id"
    )
    chains = parents.groupBy("parent_id").agg(first_reply)
    active = materialize(
        chains.selectExpr("message_id", "parent_id AS head_id", "1L AS turn")
    )
    resolved = []
    while True:
        pointers = union_all([active, *resolved]).toDF("head_id", "beyond", "further")
        advanced = materialize(
            active.join(pointers, "head_id", "left").selectExpr(
                "message_id",
                "coalesce(beyond, head_id) AS head_id",
                "turn + zeroifnull(further) AS turn",
            )
        )
        has_doubled = F.col("turn") == 2 << len(resolved)
        active = advanced.filter(has_doubled)
        resolved.append(advanced.filter(~has_doubled))
        if not active.count():
            return union_all(resolved)
