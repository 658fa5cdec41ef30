"""Cross-document substring deduplication, using suffix automata built over shards of reference passages.

Matching every document against the automata of the whole corpus would cost O(shards * documents). Instead, window
hashes first identify which passages are repeated in later documents, and where. Only those passages are sharded, and
each document chunk is sent only to the shards that contain its witnesses (earlier occurrences). The automata alone
decide what is removed, by comparing the actual words, so a 64-bit hash collision can cause a false negative but never
a false positive.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopclock.functions.sql import with_columns, named_columns
from stopclock.llm.frames import (
    extend,
    join_lookup,
    map_rows,
    checkpoint_and_free_shuffle,
    unused_column_name,
)
from stopclock.llm.spans import merge_spans
from stopclock.llm.suffix_automaton import SuffixAutomaton
from stopclock.llm.texts import clean_text, map_texts, word_starts
from stopclock.llm.witnesses import CHUNK_WORDS, find_witness_links
from stopclock.operators.joins import attach

MIN_WORDS = 13
SHARD_WORDS = 50_000
BROADCAST_WORDS = 1_000_000

_RESULT_SCHEMA = {
    "n_words": "bigint",
    "n_removed": "bigint",
    "removed_spans": "array<struct<start: int, end: int>>",
    "text": "string",
}

# Each task matches about this many shards' worth of words against one replica of an automaton.
_SHARDS_PER_LANE = 4


def remove_repeated_spans(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    shard_words: int = SHARD_WORDS,
    broadcast_words: int = BROADCAST_WORDS,
) -> DataFrame:
    """Remove from `text` every span of at least `min_words` words that also occurs under a smaller doc_id.

    Adds `n_words`, `n_removed` and `removed_spans` (word offsets into the input, end exclusive). Words are compared
    exactly and always against the original input. The remaining text keeps its whitespace, and null text stays null.
    Duplicates within a document, or between rows with the same doc_id, are kept. Rows with a null doc_id are neither
    deduplicated nor used to deduplicate other rows.

    Each automaton covers about `shard_words` words, at roughly 30 bytes per word. The automata are broadcast if the
    shards total at most `broadcast_words` words; otherwise each is replicated only to the tasks that need it.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1.")
    doc_id = F.col("doc_id").cast("bigint")
    text_hash = F.xxhash64(clean_text())
    texts = docs.select(
        doc_id, clean_text().alias("text"), text_hash.alias("version")
    ).filter("doc_id IS NOT NULL")
    links = checkpoint_and_free_shuffle(
        find_witness_links(texts.drop("version"), min_words)
    )

    passages = links.groupBy(
        "witness_id", *named_columns(stretch=f"witness_start DIV {CHUNK_WORDS}")
    ).agg(
        *named_columns(
            witness_start="min(witness_start)", witness_end="max(witness_end)"
        )
    )
    reference_words = (
        passages.agg(F.expr("sum(witness_end - witness_start)")).first()[0] or 0
    )
    num_shards = max(1, math.ceil(reference_words / shard_words))
    excerpts = checkpoint_and_free_shuffle(
        _extract_excerpts(
            texts,
            _assign_to_shards(
                links, passages, num_shards, _SHARDS_PER_LANE * shard_words
            ),
        )
    )
    spans = checkpoint_and_free_shuffle(
        _find_repeated_spans(
            excerpts, min_words, broadcast=reference_words <= broadcast_words
        )
    )

    match_col = unused_column_name(docs)
    joined = join_lookup(
        docs, {"doc_id": doc_id, "version": text_hash}, spans, match_col
    )
    dedup_result = map_texts(
        _remove_spans,
        ", ".join(map(" ".join, _RESULT_SCHEMA.items())),
        "text",
        F.col(match_col)["spans"],
    )
    return extend(
        joined,
        dedup_result,
        lambda result: {key: result[key] for key in _RESULT_SCHEMA}
        | {"text": F.coalesce(result["text"], "text")},
    ).drop(match_col)


def _assign_to_shards(
    links: DataFrame, passages: DataFrame, num_shards: int, words_per_lane: int
) -> DataFrame:
    """Assign each document's chunks (`stretches`) to shards, as references (null `lane`) or as probes to match.

    `lane` is a salt whose range grows with the shard's probe volume, so a passage shared by all documents does not
    skew a single task.
    """
    shard_expr = (
        f"pmod(xxhash64(witness_id, witness_start DIV {CHUNK_WORDS}), {num_shards})"
    )
    references = passages.select(
        *named_columns(
            doc_id="witness_id",
            shard=shard_expr,
            start="witness_start",
            end="witness_end",
        )
    )
    probes = links.groupBy(
        "doc_id", *named_columns(shard=shard_expr, stretch=f"start DIV {CHUNK_WORDS}")
    ).agg(*named_columns(start="min(start)", end="max(end)"))
    lane_counts = probes.groupBy("shard").agg(
        *named_columns(lanes=f"ceil(sum(end - start) / {words_per_lane})")
    )
    probes = with_columns(
        attach(probes, lane_counts, ["shard"]),
        lane="pmod(xxhash64(doc_id, start), lanes)",
    )
    return (
        probes.unionByName(references, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(*named_columns(stretches="collect_list(struct(shard, lane, start, end))"))
    )


def _extract_excerpts(texts: DataFrame, shard_assignments: DataFrame) -> DataFrame:
    def slice_documents(docs: Iterator[dict]) -> Iterator[tuple]:
        for doc in docs:
            words = doc["text"].encode().split()
            for shard, lane, start, end in map(dict.values, doc["stretches"]):
                yield shard, lane, doc["doc_id"], doc["version"], start, b" ".join(
                    words[start:end]
                )

    assigned_docs = attach(texts, shard_assignments, ["doc_id"], "inner")
    return map_rows(
        assigned_docs,
        slice_documents,
        "shard bigint, lane bigint, doc_id bigint, version bigint, start int, words binary",
    )


def _find_repeated_spans(
    excerpts: DataFrame, min_words: int, broadcast: bool
) -> DataFrame:
    """Build each shard's automaton, match the probe excerpts against it, and collect each text's maximal `spans`."""

    def build_automaton(passages: pa.Table) -> pa.Table:
        automaton = SuffixAutomaton.of(
            zip(passages["doc_id"].to_pylist(), passages["words"].to_pylist())
        )
        return pa.table(
            {"shard": passages["shard"][:1], "automaton": [automaton.to_bytes()]}
        )

    def match_probes(groups: Iterator[dict]) -> Iterator[tuple]:
        for group in groups:
            automaton = SuffixAutomaton.from_bytes(group["automaton"])
            for doc_id, text_hash, offset, words in map(dict.values, group["visitors"]):
                for start, end in automaton.maximal_spans(
                    words.encode().split(), doc_id, min_words
                ):
                    yield doc_id, text_hash, offset + start, offset + end

    automata = (
        excerpts.filter("lane IS NULL")
        .groupBy("shard")
        .applyInArrow(build_automaton, "shard bigint, automaton binary")
    )
    probes = excerpts.filter("lane IS NOT NULL")
    probe_groups = probes.groupBy("shard", "lane").agg(
        *named_columns(
            visitors="collect_set(struct(doc_id, version, start, string(words)))"
        )
    )
    if broadcast:
        probe_groups = probe_groups.join(F.broadcast(automata), "shard")
    else:
        replicas = automata.join(probes.select("shard", "lane").distinct(), "shard")
        probe_groups = probe_groups.join(replicas, ["shard", "lane"])
    spans = map_rows(
        probe_groups, match_probes, "doc_id bigint, version bigint, start int, end int"
    )
    return spans.groupBy("doc_id", "version").agg(
        *named_columns(spans="collect_list(struct(start, end))")
    )


def _remove_spans(text: bytes, spans: list[dict] | None) -> tuple:
    """Remove `spans` from one document and return the `_RESULT_SCHEMA` fields. The text is None if unchanged."""
    word_offsets = word_starts(text)
    if not spans:
        return len(word_offsets), 0, [], None
    removed_spans = merge_spans((span["start"], span["end"]) for span in spans)
    span_offsets = [
        word_offsets[word_idx] if word_idx < len(word_offsets) else len(text)
        for span in removed_spans
        for word_idx in span
    ]
    boundaries = [0, *span_offsets, len(text)]
    remaining_text = b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    return (
        len(word_offsets),
        sum(end - start for start, end in removed_spans),
        removed_spans,
        remaining_text,
    )
