"""Token-level chat formatting for training data.

Each turn has the form ``<|im_start|>role\\ntext<|im_end|>\\n``. The role line and text are encoded separately, and the
two markers are inserted as special token ids that no text can encode to. As a result, no token crosses a loss mask
boundary and no message can inject a turn. Literal markers within messages are also escaped with a backslash after the
``<``, so the decoded string can be parsed unambiguously.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.llm import arrays, bpe
from stayledger.llm.frames import (
    limit_arrow_batch_size,
    materialize,
    sanitize_text,
    with_rank,
)
from stayledger.operators.joins import lookup_join

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# Matches the rest of a marker after ``<``, allowing any number of escape backslashes.
_MARKER_SUFFIX_LOOKAHEAD = r"(?=\\*\|im_(?:start|end)\|>)"

_FORMATTED_SCHEMA = "conv_id long, part long, n_turns long, n_parts long, ids array<int>, loss_mask array<boolean>"

# ``lane`` is a range bucket of turn numbers, so sorting by it first preserves turn order.
_TURN_ORDER = ("lane", "turn", "role", "text")


def escape_markers(text: Column) -> Column:
    """Escape literal turn markers with a backslash. Markers that are already escaped get an extra one."""
    return F.regexp_replace(text, "<" + _MARKER_SUFFIX_LOOKAHEAD, r"<\\")


def unescape_markers(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\" + _MARKER_SUFFIX_LOOKAHEAD, "<")


@dataclass(frozen=True)
class ChatTemplate:
    """A chat template whose turn markers use the first two ids after the vocabulary.

    The loss mask covers message text from ``trained_roles``, plus their end markers if ``train_on_end`` is set.
    """

    vocabulary: bpe.Vocabulary
    trained_roles: Sequence[str] = ("assistant",)
    train_on_end: bool = False

    def format(self, turns: DataFrame, turns_per_part: int = 256) -> DataFrame:
        """Assemble ``turns`` (conv_id, turn, role, text) into conv_id, part, n_turns, n_parts, ids and loss_mask.

        Each conversation produces one row. Those with more than ``turns_per_part`` turns are split into ``n_parts``
        rows with a zero-based ``part`` index, so no conversation has to fit in one task. Turns are ordered by turn
        number (nulls last), then role and text. A null role or text is treated as empty, duplicate rows are kept as
        repeated turns, and rows with a null conv_id are dropped.
        """
        valid_turns = turns.filter(F.col("conv_id").isNotNull()).select(
            F.col("conv_id").cast("bigint"),
            F.coalesce(
                F.floor(F.col("turn") / turns_per_part), F.lit(2**63 - 1)
            ).alias("lane"),
            "turn",
            sanitize_text("role").alias("role"),
            sanitize_text("text").alias("text"),
        )
        partitioned = _with_parts(valid_turns, turns_per_part).repartition(
            "conv_id", "part"
        )
        segments = partitioned.sortWithinPartitions(
            "conv_id", "part", *_TURN_ORDER
        ).select(
            "conv_id",
            "part",
            "n_parts",
            F.concat(escape_markers(_escape_role(F.col("role"))), F.lit("\n")).alias(
                "heading"
            ),
            escape_markers(F.col("text")).alias("content"),
            F.col("role").isin(*self.trained_roles).alias("trained"),
        )
        encode = bpe.make_broadcast_encoder(self.vocabulary)
        train_on_end = self.train_on_end
        start_id = self.vocabulary.size
        end_id = self.vocabulary.size + 1
        newline_id = self.vocabulary.byte_ids[0x0A]

        def assemble_parts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, part_offsets in arrays.rebatch_by_group(
                batches, ["conv_id", "part"]
            ):
                heading_ids, heading_offsets = arrays.flatten_lists(
                    encode(batch["heading"])
                )
                content_ids, content_offsets = arrays.flatten_lists(
                    encode(batch["content"])
                )
                offsets = (
                    heading_offsets + content_offsets + 3 * np.arange(len(batch) + 1)
                )
                content_starts = offsets[:-1] + 1 + np.diff(heading_offsets)
                content_ends = offsets[1:] - 2

                ids = np.empty(offsets[-1], np.int32)
                ids[offsets[:-1]], ids[content_ends], ids[content_ends + 1] = (
                    start_id,
                    end_id,
                    newline_id,
                )
                ids[
                    arrays.concat_ranges(offsets[:-1] + 1, np.diff(heading_offsets))
                ] = heading_ids
                ids[arrays.concat_ranges(content_starts, np.diff(content_offsets))] = (
                    content_ids
                )
                trained_turns = np.flatnonzero(batch["trained"])
                mask = arrays.spans_to_mask(
                    len(ids),
                    content_starts[trained_turns],
                    content_ends[trained_turns] + train_on_end,
                )

                keys = {
                    name: batch[name].take(part_offsets[:-1])
                    for name in ("conv_id", "part")
                }
                counts = {
                    "n_turns": np.diff(part_offsets),
                    "n_parts": batch["n_parts"].take(part_offsets[:-1]),
                }
                lists = {
                    "ids": arrays.to_lists(ids, offsets[part_offsets]),
                    "loss_mask": arrays.to_lists(mask, offsets[part_offsets]),
                }
                yield pa.record_batch(keys | counts | lists)

        limit_arrow_batch_size(turns.sparkSession)
        return segments.mapInArrow(assemble_parts, _FORMATTED_SCHEMA)

    def decode(
        self, ids: Column | str = "ids", loss_mask: Column | str = "loss_mask"
    ) -> Column:
        """Decode ids to a struct of the ``formatted`` string and its loss mask spans (``masked``), still escaped."""
        limit_arrow_batch_size(SparkSession.active())
        tokens = pa.concat_arrays(
            [self.vocabulary.tokens, pa.array([TURN_START, TURN_END], pa.binary())]
        )

        @F.arrow_udf("formatted string, masked array<string>")
        def decode_batch(id_lists: pa.Array, masks: pa.Array) -> pa.Array:
            mask, offsets = arrays.flatten_lists(masks)
            starts, ends = arrays.find_true_runs(mask, offsets)
            spans = arrays.to_lists(
                id_lists.flatten().filter(mask),
                arrays.lengths_to_offsets(ends - starts),
            )
            masked = arrays.to_lists(
                bpe.decode_token_ids(tokens, spans).cast(pa.string()),
                np.searchsorted(starts, offsets),
            )
            return arrays.to_structs(
                formatted=bpe.decode_token_ids(tokens, id_lists).cast(pa.string()),
                masked=masked,
            )

        return decode_batch(ids, loss_mask)


def parse_turns(formatted: Column | str) -> Column:
    """Parse a formatted conversation into an array of unescaped (role, text) structs."""

    def parse_turn(turn: Column) -> Column:
        lines = F.split(unescape_markers(F.substring_index(turn, TURN_END, 1)), "\n", 2)
        return F.struct(_unescape_role(lines[0]).alias("role"), lines[1].alias("text"))

    return F.transform(
        F.array_remove(F.split(formatted, rf"\Q{TURN_START}\E"), ""), parse_turn
    )


def _with_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add ``part`` and ``n_parts`` columns. Only turns from long conversations need to be shuffled and ranked."""
    part_counts = turns.groupBy("conv_id").agg(
        F.ceil(F.count("*") / turns_per_part).alias("n_parts")
    )
    turns = lookup_join(
        turns,
        materialize(part_counts.filter("n_parts > 1"), "long"),
        ["conv_id"],
        spread_by=["lane"],
    )
    single_part = turns.filter("n_parts IS NULL").withColumns(
        {"n_parts": F.lit(1), "part": F.lit(0)}
    )
    multi_part = with_rank(turns.filter("n_parts IS NOT NULL"), "conv_id", *_TURN_ORDER)
    return single_part.unionByName(
        multi_part.withColumn("part", F.expr(f"rank DIV {turns_per_part}")).drop("rank")
    )


def _escape_role(role: Column) -> Column:
    return F.replace(
        F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")
    )


def _unescape_role(role: Column) -> Column:
    return F.replace(
        F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")
    )
