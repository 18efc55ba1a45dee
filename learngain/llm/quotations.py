"""Reconstruct chat conversations from email or forum messages by matching quoted text.

Archives often lack reply headers, but a reply quotes its parent with ``>`` prefixes. Each quote level is normalised,
hashed both in full and per sentence, and joined to its source messages on those hashes. Only built-in Spark
functions are used.

Input columns are ``message_id``, ``sent_at`` (any orderable type), ``role`` and ``text``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learngain.distributed.checkpoints import materialise, new_scratch_path
from learngain.distributed.lookup import SaltedJoin
from learngain.distributed.ranking import add_running_totals
from learngain.llm.words import text_or_empty
from learngain.sinks.files import write_table

CHATML_TURN = "<|im_start|>%s\n%s<|im_end|>\n"

_QUOTE_PREFIX_PATTERN = r"\A[ \t>]*>"
# Matches an attribution line such as "On Monday, Ada wrote:" directly above a quotation.
_ATTRIBUTION_PATTERN = r"(?md)^[^\n]{0,200}\b(?:wrote|writes):[ \t]*\n(?=[ \t\n]*>)"
_SENTENCE_BREAK_PATTERN = r"(?<=[.!?])\s+|\n[ \t]*\n"
_DEFAULT_ROLE = "user"

# Passage kinds, ordered from weakest to strongest match.
_SENTENCE, _WHOLE, _WHOLE_IN_CONTEXT = range(3)
_QUOTE_LEVEL_KEYS = ["number", "depth"]
# Overlap scores are rounded to nine decimal places, so pruning thresholds need this tolerance.
_ROUNDING_MARGIN = 2e-9
# Joining a quotation to every source of a sentence has a high fan-out, so keep shards small.
_QUOTATIONS_PER_SHARD = 100


def link_replies(messages: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Return each distinct message with its unquoted ``content`` and its parent's id as ``reply_to``.

    A quote level matches an earlier message if it repeats that message's full content, ignoring case, punctuation and
    line breaks. Messages that also contain the level's nested quotation are preferred. Without a full match, it
    matches the earlier message with the highest sentence overlap, which must be at least ``min_share``. Longer and
    rarer sentences carry more weight, and ties go to the latest message. The shallowest matched level, returned as
    ``quote_depth``, determines the parent, so a reply to a missing message is linked to the message that one quoted.
    A message with no matching quotation has no parent.

    Messages are ordered by ``sent_at`` and then ``message_id``, nulls first. Duplicate rows are dropped; rows that
    differ are separate messages even if their ids are equal or null. Null text gives empty content, long texts are not
    truncated, and a null role defaults to 'user'. Other columns are ignored. Empty input returns an empty result.
    """
    parsed = _parse_messages(messages)
    links = _find_reply_links(parsed, min_share)
    parents = parsed.selectExpr("number AS parent", "message_id AS reply_to")
    links_with_ids = SaltedJoin(links, ["parent"]).join(
        links, parents, spread_by=["number"]
    )
    linked = parsed.join(links_with_ids.hint("merge"), "number", "left")
    return linked.selectExpr(
        "message_id", "sent_at", "role", "content", "reply_to", "depth AS quote_depth"
    )


def build_conversations(
    messages: DataFrame,
    min_share: float = 0.5,
    max_turns: int = 256,
    turn_format: str = CHATML_TURN,
) -> DataFrame:
    """Group messages into conversations. See :func:`link_replies` for matching rules and edge cases.

    The first reply to a message continues its conversation. Each later reply starts a new one, with the parent
    prepended for context. Apart from these context turns, every message appears in exactly one conversation.
    Conversations longer than ``max_turns`` are split across rows, numbered by ``part`` from 0.

    Returns ``conversation_id`` (the id of the first non-context message), ``part``, ``n_turns``, ``turns``
    (``message_id``, ``role`` and ``content``, in reply order) and ``text`` (the turns rendered with ``turn_format``).
    """
    parsed = _parse_messages(messages)
    links = _find_reply_links(parsed, min_share)
    continuations = materialise(
        links.groupBy("parent").agg(F.min("number").alias("number"))
    )
    branches = materialise(
        links.join(continuations.select("number").hint("merge"), "number", "left_anti")
    )

    turns = parsed.selectExpr("number", "struct(message_id, role, content) AS turn")
    heads = parsed.select("number", "message_id").join(
        branches.hint("merge"), "number", "left"
    )
    positions = _compute_chain_positions(heads, continuations)
    branch_heads = heads.dropna(subset="parent").selectExpr(
        "parent", "struct(number, message_id) AS head", "0L AS place"
    )
    context_turns = SaltedJoin(branches, ["parent"]).join(
        branch_heads, turns.withColumnRenamed("number", "parent"), ["head"]
    )
    all_turns = (
        positions.join(turns.hint("merge"), "number")
        .drop("number")
        .unionByName(context_turns.drop("parent"))
    )

    rendered = F.transform(
        "turns", lambda turn: F.format_string(turn_format, turn.role, turn.content)
    )
    return (
        all_turns.groupBy("head", F.expr(f"place DIV {max_turns}").alias("part"))
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "turn")))
            .getField("turn")
            .alias("turns")
        )
        .selectExpr(
            "head.message_id AS conversation_id",
            "part",
            "size(turns) AS n_turns",
            "turns",
        )
        .withColumn("text", F.array_join(rendered, ""))
    )


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages and derive a chronological ``number``, unquoted ``content`` and hashed ``passages``."""

    def parse_line(text: Column) -> Column:
        depth = F.regexp_count(
            F.regexp_extract(text, _QUOTE_PREFIX_PATTERN, 0), F.lit(">")
        )
        return F.struct(
            depth.alias("depth"),
            F.regexp_replace(text, _QUOTE_PREFIX_PATTERN, "").alias("text"),
        )

    def build_level(depth: Column) -> Column:
        level_lines = F.transform(
            "lines", lambda line: F.when(line.depth == depth, line.text).otherwise("")
        )
        return F.struct(
            depth.alias("depth"),
            _split_sentences(F.array_join(level_lines, "\n")).alias("sentences"),
        )

    cleaned_text = F.regexp_replace(
        F.regexp_replace(text_or_empty(), r"\r\n?", "\n"), _ATTRIBUTION_PATTERN, ""
    )
    unquoted_text = F.array_join(
        F.filter("lines", lambda line: line.depth == 0).getField("text"), "\n"
    )
    metadata_cols = ["message_id", "sent_at", "role"]
    parsed = (
        messages.select(
            "message_id",
            "sent_at",
            F.coalesce(F.col("role").cast("string"), F.lit(_DEFAULT_ROLE)).alias(
                "role"
            ),
            F.transform(F.split(cleaned_text, "\n"), parse_line).alias("lines"),
        )
        .select(
            *metadata_cols,
            F.btrim(unquoted_text, F.lit(" \t\n")).alias("content"),
            F.transform(
                F.sort_array(F.array_distinct("lines.depth")), build_level
            ).alias("levels"),
        )
        .select(
            *metadata_cols,
            "content",
            F.flatten(F.transform("levels", _extract_passages)).alias("passages"),
        )
        .distinct()
    )
    order_cols = ["sent_at", "message_id", "tie_break"]
    with_tie_break = parsed.selectExpr(
        "*", "1 AS n", "xxhash64(role, content, passages) AS tie_break"
    )
    return materialise(
        add_running_totals(with_tie_break, ["n"], order_cols).selectExpr(
            "n_running AS number", *parsed.columns
        )
    )


def _split_sentences(text: Column) -> Column:
    """Split text into lower-case sentences, keeping only letters and digits."""
    sentences = F.split(F.lower(text), _SENTENCE_BREAK_PATTERN)
    return F.array_remove(
        F.transform(
            sentences,
            lambda sentence: F.regexp_replace(sentence, r"[^\p{L}\p{N}]+", ""),
        ),
        "",
    )


def _extract_passages(level: Column, index: Column) -> Column:
    """Hash a quote level's sentences, its full text, and its full text combined with any nested quotation.

    The last hash distinguishes messages with identical content, such as a bare 'Yes.', by the text they quote.
    """

    def build_passage(text: Column, kind: int) -> Column:
        return F.struct(
            F.xxhash64(F.lit(kind), text).alias("passage"),
            level.depth.alias("depth"),
            F.length(text).alias("length"),
            F.lit(kind).alias("kind"),
        )

    sentences = F.transform(
        F.array_distinct(level.sentences), lambda text: build_passage(text, _SENTENCE)
    )
    full_text = F.array_join(level.sentences, "")
    nested_text = F.array_join(F.get("levels", index + 1).getField("sentences"), "")
    full_passages = F.array(
        build_passage(full_text, _WHOLE),
        build_passage(
            F.concat_ws("", full_text, F.lit(">"), nested_text), _WHOLE_IN_CONTEXT
        ),
    )
    return F.when(
        F.size(level.sentences) > 0, F.concat(sentences, full_passages)
    ).otherwise(sentences)


def _find_reply_links(parsed: DataFrame, min_share: float) -> DataFrame:
    """Return each reply's ``number``, the number of its ``parent``, and the ``depth`` of the matching quotation.

    A full-text match always ranks highest, so sentence overlap is only scored for levels shallower than the first one.
    """
    passages = parsed.select("number", F.inline("passages"))
    quotations, sources = _split_quotations_and_sources(
        passages.filter(F.col("kind") != _SENTENCE)
    )
    full_matches = materialise(
        _join_latest_source(quotations, sources)
        .groupBy("number")
        .agg(
            F.expr("max_by(parent, struct(-depth, kind)) AS parent"),
            F.expr("min(depth) AS depth"),
        )
    )
    unmatched = materialise(
        parsed.join(
            full_matches.selectExpr("number", "depth AS settled").hint("merge"),
            "number",
            "left",
        )
        .select("number", "settled", F.inline("passages"))
        .filter(
            f"kind = {_SENTENCE} AND depth > 0 AND (settled IS NULL OR depth < settled)"
        )
        .drop("settled")
    )
    if unmatched.isEmpty():
        return full_matches
    sentences = passages.filter(f"kind = {_SENTENCE} AND depth = 0").unionByName(
        unmatched
    )
    links = full_matches.unionByName(
        _find_best_parents(*_split_quotations_and_sources(sentences), min_share)
    )
    shallowest_link = F.expr("min_by(struct(parent, depth), depth) AS link")
    return materialise(
        links.groupBy("number").agg(shallowest_link).select("number", "link.*")
    )


def _split_quotations_and_sources(passages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split passages into quotations and sources. ``written_running`` is the running count of sources per passage."""
    flagged = passages.withColumn("written", F.expr("int(depth = 0)"))
    with_counts = materialise(
        add_running_totals(flagged, ["written"], ["number", "written"], per=["passage"])
    )
    sources = with_counts.filter("depth = 0").selectExpr(
        "passage", "written_running", "number AS parent"
    )
    return with_counts.filter("depth > 0").drop("written", "written_total"), sources


def _join_latest_source(quotations: DataFrame, sources: DataFrame) -> DataFrame:
    """Add the latest earlier source as ``parent``. The join has no fan-out and is salted to handle skewed passages."""
    return SaltedJoin(quotations, ["passage", "written_running"]).join(
        quotations, sources, spread_by=["number"]
    )


def _find_best_parents(
    quotations: DataFrame, sources: DataFrame, min_share: float
) -> DataFrame:
    """For each quote level, select the earlier message with the highest sentence overlap as ``parent``.

    With a level's sentences sorted rarest first, a message's overlap is bounded by the ``reach`` of the first one it
    contains: the total share of that sentence and all later ones. The latest source of the rarest sentence is the best
    match if it contains every sentence that has a source. Otherwise its overlap sets a pruning threshold, and every
    source of a sentence whose ``reach`` meets that threshold is a candidate.
    """
    level_window = Window.partitionBy(*_QUOTE_LEVEL_KEYS)
    rarest_first = level_window.orderBy("written_running", "passage")
    most_common_first = level_window.orderBy(
        F.desc("written_running"), F.desc("passage")
    )
    weight = F.expr("length / greatest(written_running, 1)")
    matched_sentences = materialise(
        quotations.withColumn("share", weight / F.sum(weight).over(level_window))
        .filter("written_running > 0")
        .withColumn("reach", F.sum("share").over(most_common_first))
        .withColumn("is_rarest", F.row_number().over(rarest_first) == 1)
    )
    baseline = _compute_sentence_overlap(
        _join_latest_source(matched_sentences.filter("is_rarest"), sources),
        matched_sentences,
        sources,
    )

    thresholds = baseline.select(
        *_QUOTE_LEVEL_KEYS,
        "n_held",
        (F.greatest("held", F.lit(min_share)) - _ROUNDING_MARGIN).alias("bar"),
    )
    probe_sentences = materialise(
        matched_sentences.join(thresholds.hint("merge"), _QUOTE_LEVEL_KEYS)
        .withColumn("n_known", F.count("*").over(level_window))
        .withColumn(
            "rest", F.sum(F.expr("if(reach < bar, share, 0)")).over(level_window)
        )
        .filter("n_held < n_known AND reach >= bar")
        .selectExpr(*_QUOTE_LEVEL_KEYS, "passage", "share", "bar - rest AS needed")
    )
    candidates = (
        SaltedJoin(probe_sentences, ["passage"], _QUOTATIONS_PER_SHARD)
        .join(
            probe_sentences, sources.select("passage", "parent"), spread_by=["number"]
        )
        .filter("parent < number")
        .groupBy(*_QUOTE_LEVEL_KEYS, "parent")
        .agg(F.expr("sum(share) >= max(needed) AS can_win"))
        .filter("can_win")
    )
    valid_matches = baseline.union(
        _compute_sentence_overlap(candidates, matched_sentences, sources)
    ).filter(F.col("held") >= min_share)
    return valid_matches.groupBy(*_QUOTE_LEVEL_KEYS).agg(
        F.expr("max_by(parent, struct(held, parent)) AS parent")
    )


def _compute_sentence_overlap(
    candidates: DataFrame, sentences: DataFrame, sources: DataFrame
) -> DataFrame:
    """Count matching sentences (``n_held``) and sum their shares (``held``) per quote level and candidate ``parent``."""
    candidate_pairs = materialise(candidates.select(*_QUOTE_LEVEL_KEYS, "parent"))
    probes = candidate_pairs.join(
        sentences.select(*_QUOTE_LEVEL_KEYS, "passage", "share").hint("merge"),
        _QUOTE_LEVEL_KEYS,
    )
    matches = SaltedJoin(probes, ["parent", "passage"]).join(
        probes, sources.select("parent", "passage"), ["number"]
    )
    # Round the sums so that floating-point summation order cannot affect tie-breaking.
    overlap = matches.groupBy(*_QUOTE_LEVEL_KEYS, "parent").agg(
        F.expr("count(*) AS n_held"), F.expr("round(sum(share), 9) AS held")
    )
    return materialise(overlap)


def _compute_chain_positions(heads: DataFrame, continuations: DataFrame) -> DataFrame:
    """Compute each message's ``head`` (the first message in its chain) and ``place`` (its conversation position).

    ``heads`` contains every message, with ``parent`` set for those that start a branch. Pointer jumping doubles the
    distance covered in each iteration, so the iteration count is logarithmic in the longest chain. Each iteration is
    written to a table because a checkpoint would retain Spark's size estimate, which squares with every self-join.
    """
    positions = materialise(
        heads.join(
            continuations.withColumnRenamed("parent", "ancestor").hint("merge"),
            "number",
            "left",
        ).selectExpr(
            "number",
            "ancestor",
            "struct(number, message_id) AS head",
            "bigint(coalesce(ancestor, parent) IS NOT NULL) AS place",
        )
    )
    while not (unresolved := positions.filter("ancestor IS NOT NULL")).isEmpty():
        pointers = unresolved.selectExpr(
            "number AS climber", "ancestor AS number", "place AS distance"
        )
        with_ancestors = pointers.join(positions.hint("merge"), "number")
        updated = with_ancestors.selectExpr(
            "climber", "ancestor", "head", "distance + place"
        )
        next_positions = (
            positions.filter("ancestor IS NULL").union(updated).hint("rebalance")
        )
        positions = write_table(
            next_positions, new_scratch_path(heads.sparkSession, "reply-chains")
        )
    return positions.drop("ancestor")
