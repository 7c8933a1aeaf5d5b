"""Chat formatting by prefix-target expansion: one training example per assistant turn.

Each example uses all turns before a reply as context, and the loss mask covers only that reply.
The last example contains the full conversation, so a conversation must fit in a single string.
The total size of its examples is quadratic, so they are written by multiple tasks.
"""

from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    array_size,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    element_at,
    explode,
    inline,
    left,
    length,
    lit,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from threadlens.operators.skew import get_shuffle_partitions

EXAMPLES_PER_BATCH = 16


def _quote_regex(string: str) -> str:
    return rf"\Q{string}\E"


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``turn_start``, the role, ``role_end``, the text and ``turn_end``.

    Inside roles and texts, these markers and the ``reserved`` strings are escaped with a backslash
    after their first character, and backslashes are doubled. This prevents turn injection.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "A control string needs two characters or more and no backslash"
            )
        markers = self.controls[:3]
        for marker, control in product(markers, self.controls):
            overlapping = any(
                marker.endswith(control[:n]) or control.endswith(marker[:n])
                for n in range(1, min(len(marker), len(control)))
            )
            nested = marker != control and (marker in control or control in marker)
            if overlapping or nested or markers.count(marker) > 1:
                raise ValueError(
                    f"The control strings {marker} and {control} can't be told apart"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.role_end, self.turn_end, *self.reserved)

    def escape(self, text: Column) -> Column:
        lookahead = "|".join([r"\\", *map(_quote_regex, self.controls)])
        first_chars = "".join(
            rf"\x{{{ord(control[0]):x}}}" for control in ("\\", *self.controls)
        )
        return regexp_replace(
            text, f"(?=[{first_chars}])(?={lookahead})(?s:.)", r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of turns with ``role`` and ``text`` fields."""

        def parse_turn(rendered: Column) -> Column:
            content = substring_index(rendered, self.turn_end, 1)
            role, text = (
                substring_index(content, self.role_end, side) for side in (1, -1)
            )
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(formatted, _quote_regex(self.turn_start)), ""),
            parse_turn,
        )


def _build_transcripts(
    turns: DataFrame, template: ChatTemplate, trained_role: str
) -> DataFrame:
    """Build each conversation's full ``text`` and the ``targets`` at which its examples end."""
    role, text = (coalesce(col(name), lit("")) for name in ("role", "text"))
    header = concat(
        lit(template.turn_start), template.escape(role), lit(template.role_end)
    )
    cumulative_window = (
        Window.partitionBy("conv_id")
        .orderBy(asc_nulls_last("turn"), role, text)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    loss_end = col("end") - len(template.turn_end)
    loss_chars = when(role == trained_role, length("body")).otherwise(0)
    target = struct(
        "n_turns",
        "end",
        (role == trained_role).alias("trainable"),
        (loss_end - loss_chars).alias("loss_start"),
        loss_end.alias("loss_end"),
    )
    sorted_turns = sort_array(collect_list(struct("n_turns", "rendered")))["rendered"]
    replies = collect_list(when(col("target.trainable"), col("target")))
    return (
        turns.select("conv_id", "turn", "role", "text")
        .repartition("conv_id")
        .withColumn("body", template.escape(text))
        .withColumn("rendered", concat(header, "body", lit(template.turn_end)))
        .withColumn("n_turns", count("*").over(cumulative_window))
        .withColumn("end", F.sum(length("rendered")).over(cumulative_window))
        .withColumn("target", target)
        .groupBy("conv_id")
        .agg(
            array_join(sorted_turns, "").alias("text"),
            count("*").alias("all_turns"),
            sort_array(array_union(replies, array(F.max("target")))).alias("targets"),
        )
    )


def _distribute_target_batches(transcripts: DataFrame) -> DataFrame:
    """Repartition the targets of long conversations in batches, each with its text prefix."""
    is_long = size("targets") > EXAMPLES_PER_BATCH
    batch_size = lit(EXAMPLES_PER_BATCH)
    batches = (
        transcripts.filter(is_long)
        .withColumn("first", explode(sequence(lit(1), size("targets"), batch_size)))
        .withColumn("targets", F.slice("targets", col("first"), batch_size))
        .withColumn("text", left("text", element_at("targets", -1)["end"]))
        .repartition(
            get_shuffle_partitions(transcripts.sparkSession), "conv_id", "first"
        )
    )
    return transcripts.filter(~is_long).unionByName(batches.drop("first"))


def expand_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
) -> DataFrame:
    """Expand rows of ``conv_id``, ``turn``, ``role`` and ``text`` into training examples.

    Each example has ``conv_id``, ``n_turns``, the formatted ``text``, the loss mask as the code
    point range ``[loss_start, loss_end)``, ``trainable`` and ``is_last``. A conversation that
    doesn't end with a reply gets an extra non-trainable example with an empty mask, so that no
    turn is dropped.

    Null roles and texts are treated as empty, and long texts are not truncated. Null turn numbers
    sort last, ties are broken by role and text, and duplicate rows count as separate turns. Rows
    with a null ``conv_id`` form one conversation. Other columns are ignored, and empty input
    produces no examples.
    """
    batches = _distribute_target_batches(
        _build_transcripts(turns, template, trained_role)
    )
    return batches.select("conv_id", "text", "all_turns", inline("targets")).select(
        "conv_id",
        "n_turns",
        left("text", "end").alias("text"),
        "loss_start",
        "loss_end",
        "trainable",
        (col("n_turns") == col("all_turns")).alias("is_last"),
    )


def audit_examples(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation counts and checksums by parsing the formatted examples.

    ``n_turns`` and ``turns_sha256`` cover the turns parsed from the last example, each serialised
    as role, newline, text, newline. ``loss_chars`` and ``loss_sha256`` cover the unescaped text
    under all loss masks, in order. ``formatted_chars`` is the total length of all examples.
    """
    loss_text = substring(
        "text", col("loss_start") + 1, col("loss_end") - col("loss_start")
    )
    lines = transform(
        "parsed", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    reply = struct("n_turns", template.unescape(loss_text).alias("text"))
    return (
        examples.withColumn("parsed", when(col("is_last"), template.parse(col("text"))))
        .groupBy("conv_id")
        .agg(
            F.max(array_size("parsed")).cast("long").alias("n_turns"),
            F.max(sha2(array_join(lines, ""), 256)).alias("turns_sha256"),
            array_join(sort_array(collect_list(reply))["text"], "").alias("trained"),
            F.sum(length("text")).alias("formatted_chars"),
        )
        .select(
            "conv_id",
            "n_turns",
            "turns_sha256",
            length("trained").cast("long").alias("loss_chars"),
            sha2("trained", 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )
