"""Language-model scoring by logistic context mixing, in bits per byte.

Training aggregates the events of all texts into a count table that grows with the corpus. The table
is sharded by stem hash; each shard trains the gated weights and the refiner online, and the
parameters are averaged (McDonald, Hall and Mann, 2010). Hot stems are broadcast and scored
map-side, and the rest are scored by a join with their shards. Scoring does not update the model, so
no text affects another's score.
"""

import math
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    lit,
    pmod,
    sha2,
    shiftright,
    struct,
    unhex,
    xxhash64,
    zeroifnull,
)

from threadlens.llm.arrays import (
    from_lists,
    parent_indices,
    find_runs,
    sum_by_key,
    to_lists,
)
from threadlens.llm.bit_models import Contexts, Mixer, Predictors, byte_events
from threadlens.llm.tables import filter_by_ids
from threadlens.llm.tasks import (
    ROW_BITS,
    Columns,
    map_groups,
    map_partitions,
    text_or_empty,
    with_computed_columns,
)
from threadlens.llm.vector_sums import sum_over_partitions
from threadlens.sources.workspace import (
    materialize,
    materialize_with_metrics,
    scratch_folder,
)

MAX_ORDER = 5
_BATCH_EVENTS = 4_096
_EVENTS_PER_COUNT_BATCH = 2_000_000
_SHARD_EVENTS = 1_000_000

EventCounts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class MixingModel:
    """A fitted model. ``overflow`` holds ``event`` and ``n`` for any stems not in ``predictors``."""

    predictors: Broadcast
    mixer_parameters: np.ndarray
    overflow: DataFrame | None = None


@dataclass(frozen=True)
class _EventCosts:
    """Sorted broadcast events with their costs and stems. ``stems`` is None without overflow."""

    events: np.ndarray
    costs: np.ndarray
    stems: np.ndarray | None


def _merge_event_counts(partial_counts: list[EventCounts]) -> EventCounts:
    events, counts = map(np.concatenate, zip(*partial_counts))
    partial_counts.clear()
    return sum_by_key(events, counts)


def _iter_event_counts(
    chunks: Iterator[pa.RecordBatch], order: int
) -> Iterator[EventCounts]:
    """Yield sorted distinct events and their counts, pre-aggregated over consecutive chunks."""
    pending = []
    for chunk in chunks:
        pending.append(
            np.unique(byte_events(chunk["text"], order)[0], return_counts=True)
        )
        if sum(len(events) for events, _ in pending) >= _EVENTS_PER_COUNT_BATCH:
            pending.append(_merge_event_counts(pending))
            if len(pending[0][0]) >= _EVENTS_PER_COUNT_BATCH // 2:
                yield pending.pop()
    if pending:
        yield _merge_event_counts(pending)


def _split_batches(values: np.ndarray) -> list[np.ndarray]:
    return np.split(values, range(_BATCH_EVENTS, len(values), _BATCH_EVENTS))


def _count_events(chunks: Iterator[pa.RecordBatch], order: int) -> Iterator[Columns]:
    for event_counts in _iter_event_counts(chunks, order):
        for events, counts in zip(*map(_split_batches, event_counts)):
            yield {"event": events.view(np.int64), "n": counts}


def _to_tally(table: pa.Table) -> EventCounts:
    return sum_by_key(table["event"].to_numpy(), table["n"].to_numpy())


def _stem_column(contexts: Contexts) -> Column:
    shifted = shiftright("event", 8 * (contexts.order - contexts.stem_bytes))
    return shifted % (1 << 8 * contexts.stem_bytes)


def _stem_keys(contexts: Contexts, events: np.ndarray) -> np.ndarray:
    return contexts.keys(events, contexts.stem_bytes) >> 8


def _map_shards(
    counted: DataFrame,
    contexts: Contexts,
    func: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to materialised events sharded by stem. Shard count scales with row count."""
    shard = pmod(xxhash64(_stem_column(contexts)), counted.count() // _SHARD_EVENTS + 1)
    return map_groups(counted.withColumn("shard", shard), ["shard"], func, schema)


def _build_short_predictors(counted: DataFrame, contexts: Contexts) -> Predictors:
    truncated = col("event").bitwiseAND(
        -1 << 8 * (contexts.order - contexts.stem_bytes + 1)
    )
    short_counts = counted.groupBy(truncated.alias("event")).agg(F.sum("n").alias("n"))
    return Predictors.of_short(contexts, *_to_tally(short_counts.toArrow()))


def _train_mixer(shard: pa.Table, short_predictors: Predictors) -> Columns:
    """Train on one shard and return its byte count, then its parameters weighted by that count."""
    events, counts = _to_tally(shard)
    mixer = Mixer(
        short_predictors.with_long(events, counts),
        Mixer.initial_parameters(short_predictors.contexts),
    )
    n_batches = -(-len(events) // _BATCH_EVENTS)
    for batch in range(n_batches):
        mixer.learn(events[batch::n_batches].copy(), counts[batch::n_batches])
    return {"weighted": [np.append(1.0, mixer.parameters) * counts.sum()]}


def _fit_mixer(counted: DataFrame, short_predictors: Predictors) -> np.ndarray:
    initial_parameters = Mixer.initial_parameters(short_predictors.contexts)
    predictors_bc = counted.sparkSession.sparkContext.broadcast(short_predictors)
    length = 1 + len(initial_parameters)

    def sum_partition(chunks: Iterator[pa.RecordBatch]) -> np.ndarray:
        batches = (
            from_lists(chunk["weighted"])[0].reshape(-1, length) for chunk in chunks
        )
        return sum((batch.sum(axis=0) for batch in batches), np.zeros(length))

    shard_parameters = _map_shards(
        counted,
        short_predictors.contexts,
        lambda shard: _train_mixer(shard, predictors_bc.value),
        "weighted array<double>",
    )
    weighted_sum = sum_over_partitions(shard_parameters, sum_partition, length)
    return weighted_sum[1:] / weighted_sum[0] if weighted_sum[0] else initial_parameters


def _split_broadcast_events(
    counted: DataFrame, contexts: Contexts, max_events: int
) -> list[DataFrame]:
    """Split up to ``max_events`` events, from the stems with the highest mean count, from the rest."""
    counted = counted.withColumn("stem", _stem_column(contexts))
    stems = counted.groupBy("stem").agg(
        count("*").alias("events"), avg("n").alias("use")
    )
    stems = stems.toArrow().sort_by([("use", "descending"), ("stem", "ascending")])
    within_limit = stems["events"].to_numpy().cumsum() <= max_events
    hot_stems = counted.sparkSession.createDataFrame(
        stems.select(["stem"]).filter(within_limit)
    )
    return [
        filter_by_ids(counted, hot_stems, keep).drop("stem") for keep in (True, False)
    ]


def fit_mixing_model(
    docs: DataFrame,
    order: int = MAX_ORDER,
    table_bits: int = 22,
    text_col: str = "text",
) -> MixingModel:
    """Fit a model on every byte of every row, using contexts of 0 to ``order`` bytes.

    Each context has its own exact counts. Counts for up to ``2 ** table_bits`` distinct events are
    broadcast and the rest go to an overflow table; neither this limit nor the partitioning affects
    scores beyond rounding. Null texts are treated as empty, and rows are not deduplicated. A model
    fitted on empty input assigns eight bits to every byte.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 1 to {MAX_ORDER}")
    texts = docs.select(text_or_empty(text_col))
    contexts = Contexts(order)
    event_counts = map_partitions(
        texts, lambda chunks: _count_events(chunks, order), "event long, n long"
    )
    with scratch_folder(docs.sparkSession) as scratch:
        event_counts, metrics = materialize_with_metrics(
            event_counts.groupBy("event").agg(F.sum("n").alias("n")),
            scratch,
            events=count("*"),
        )
        short_predictors = _build_short_predictors(event_counts, contexts)
        parameters, overflow = _fit_mixer(event_counts, short_predictors), None
        if metrics["events"] > 1 << table_bits:
            event_counts, overflow_counts = _split_broadcast_events(
                event_counts, contexts, 1 << table_bits
            )
            overflow = materialize(overflow_counts)
        predictors = short_predictors.with_long(*_to_tally(event_counts.toArrow()))
    return MixingModel(
        docs.sparkSession.sparkContext.broadcast(predictors), parameters, overflow
    )


def _compute_event_costs(mixer: Mixer, events: np.ndarray) -> np.ndarray:
    return np.concatenate([mixer.cost(batch) for batch in _split_batches(events)])


def _precompute_broadcast_costs(model: MixingModel) -> _EventCosts:
    """Compute each broadcast event's cost once, to avoid recomputing it in every chunk."""
    predictors = model.predictors.value
    contexts = predictors.contexts
    keys = predictors.by_length[-1].keys
    events = np.sort((keys & 255) << 8 * contexts.order | keys >> 8)
    stems = None if model.overflow is None else np.unique(_stem_keys(contexts, events))
    return _EventCosts(
        events,
        _compute_event_costs(Mixer(predictors, model.mixer_parameters), events),
        stems,
    )


def _compute_code_lengths(texts: pa.Array, mixer: Mixer, cache: _EventCosts) -> Columns:
    """Return each text's ``bits`` from the broadcast counts and its ``remaining`` unscored events."""
    contexts = mixer.predictors.contexts
    events, sizes = byte_events(texts, contexts.order)
    events = events.view(np.int64) << ROW_BITS | parent_indices(sizes)
    events.sort()
    starts, counts = find_runs(events >> ROW_BITS)
    distinct = events[starts] >> ROW_BITS
    rows = events & (1 << ROW_BITS) - 1

    cache_idx = cache.events.searchsorted(distinct)
    is_cached = cache_idx < len(cache.events)
    is_cached[is_cached] = cache.events[cache_idx[is_cached]] == distinct[is_cached]
    is_overflow = np.zeros(len(distinct), bool)
    if cache.stems is not None:
        is_overflow[~is_cached] = ~np.isin(
            _stem_keys(contexts, distinct[~is_cached]), cache.stems
        )
    costs = np.zeros(len(distinct))
    is_unseen = ~is_cached & ~is_overflow
    costs[is_cached], costs[is_unseen] = cache.costs[
        cache_idx[is_cached]
    ], _compute_event_costs(mixer, distinct[is_unseen])

    overflow_idx = np.flatnonzero(is_overflow.repeat(counts))
    remaining = (
        events[overflow_idx[np.argsort(rows[overflow_idx], kind="stable")]] >> ROW_BITS
    )
    return {
        "n_bytes": sizes,
        "bits": np.bincount(rows, costs.repeat(counts)),
        "remaining": to_lists(
            remaining, np.bincount(rows[overflow_idx], minlength=len(sizes))
        ),
    }


def _compute_shard_costs(
    shard: pa.Table, short_predictors: Predictors, parameters: np.ndarray
) -> Columns:
    """Compute the costs of the shard's query events, which are marked by a count of 0."""
    query_events = np.sort(shard["event"].to_numpy()[shard["n"].to_numpy() == 0])
    mixer = Mixer(short_predictors.with_long(*_to_tally(shard)), parameters)
    return {"event": query_events, "cost": _compute_event_costs(mixer, query_events)}


def _add_overflow_costs(partial_scores: DataFrame, model: MixingModel) -> DataFrame:
    """Return ``n_bytes`` and ``bits`` per ``digest``, including the ``remaining`` events' cost."""
    predictors = model.predictors
    parameters = model.mixer_parameters
    with scratch_folder(partial_scores.sparkSession) as scratch:
        partial_scores = materialize(partial_scores.dropDuplicates(["digest"]), scratch)
        remaining = partial_scores.select("digest", explode("remaining").alias("event"))
        query_events = materialize(remaining.select("event").distinct(), scratch)
        costs = _map_shards(
            model.overflow.unionByName(query_events.withColumn("n", lit(0))),
            predictors.value.contexts,
            lambda shard: _compute_shard_costs(shard, predictors.value, parameters),
            "event long, cost double",
        )
        overflow_costs = (
            remaining.join(costs, "event")
            .groupBy("digest")
            .agg(F.sum("cost").alias("cost"))
        )
        bits = (col("bits") + zeroifnull("cost")).alias("bits")
        return materialize(
            partial_scores.join(overflow_costs, "digest", "left").select(
                "digest", "n_bytes", bits
            )
        )


def _scores(bits: np.ndarray | Column, n_bytes: np.ndarray | Column) -> Columns:
    return {"score": -bits * math.log10(2), "bits_per_byte": bits / n_bytes}


def score_by_mixing(
    docs: DataFrame, model: MixingModel, text_col: str = "text"
) -> DataFrame:
    """Add ``score``, the log10 probability of the text and its end marker, and ``bits_per_byte``.

    The end marker counts as one byte, so an empty text has a finite score; null texts are treated
    as empty. Every row is scored regardless of its other columns, and identical texts get identical
    scores. Existing columns with these two names are overwritten. If the model has an overflow
    table, the input is read twice.
    """
    predictors = model.predictors
    parameters = model.mixer_parameters
    text = text_or_empty(text_col)
    costs_bc = docs.sparkSession.sparkContext.broadcast(
        _precompute_broadcast_costs(model)
    )

    def compute_lengths(texts: pa.Array) -> Columns:
        return _compute_code_lengths(
            texts, Mixer(predictors.value, parameters), costs_bc.value
        )

    def score_texts(texts: pa.Array) -> Columns:
        lengths = compute_lengths(texts)
        return _scores(lengths["bits"], lengths["n_bytes"])

    if model.overflow is None:
        return with_computed_columns(
            docs, text, score_texts, "score double, bits_per_byte double"
        )

    digest = unhex(sha2(text, 256))
    partial_scores = with_computed_columns(
        docs.select(digest.alias("digest"), text),
        col("text"),
        compute_lengths,
        "n_bytes long, bits double, remaining array<long>",
    )
    join_key, result_col = (
        f"{name}_{uuid.uuid4().hex}" for name in ("digest", "found")
    )
    code_lengths = _add_overflow_costs(partial_scores.drop("text"), model)
    code_lengths = code_lengths.select(
        col("digest").alias(join_key), struct("bits", "n_bytes").alias(result_col)
    )
    joined = docs.withColumn(join_key, digest).join(code_lengths, join_key, "left")
    return joined.withColumns(
        _scores(col(result_col).bits, col(result_col).n_bytes)
    ).drop(join_key, result_col)
