"""Convert conversations to token ids with a loss mask.

A conversation is rendered as one string and encoded once, so its tokens exactly match those used at
inference time. The tokenizer reports character offsets, and two binary searches per trained turn
find the tokens that overlap it. The template's markers are special tokens, so no token crosses a
turn boundary.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerwatch.llm.arrays import lengths_to_offsets, concat_ranges
from peerwatch.llm.chat_template import ChatTemplate, Turn
from peerwatch.llm.frames import (
    Batches,
    records_to_batches,
    broadcast_if_small,
    repartition_and_sort,
    map_batches,
    records,
    text_or_empty,
)
from peerwatch.llm.tokenizing import load_tokenizer, read_tokenizer, shared_encoder
from peerwatch.operators.relational import join_null_safe
from peerwatch.sources.scratch import materialize

# Per-turn overhead added to the role and text lengths when estimating record size.
_CHARS_PER_TURN = 16
_RECORDS_PER_DECODE = 64
_POSITION_FIELDS = {"conv_id": pa.int64(), "section": pa.int64(), "part": pa.int64()}
_RENDERED_SCHEMA = pa.schema(
    {**_POSITION_FIELDS, "text": pa.string(), "trained_edges": pa.list_(pa.int64())}
)
_FORMATTED_SCHEMA = pa.schema(
    {
        **_POSITION_FIELDS,
        "text": pa.string(),
        "token_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
    }
)
_DECODED_SCHEMA = pa.schema(
    {
        **_POSITION_FIELDS,
        "formatted_chars": pa.int64(),
        "turns": pa.list_(pa.struct({"role": pa.string(), "text": pa.string()})),
        "loss_text": pa.string(),
    }
)


@dataclass(frozen=True)
class ChatFormatter:
    """Format conversations given a tokenizer definition, a template and the roles to train on.

    With `train_on_closer`, the loss also covers the closing marker of each trained turn, which
    teaches the model to stop. Conversations longer than `max_chars` characters are split into
    multiple records at turn boundaries.
    """

    definition: str
    template: ChatTemplate
    trained_roles: Sequence[str] = ("assistant",)
    train_on_closer: bool = False
    max_chars: int = 1 << 18

    @classmethod
    def load(
        cls,
        tokenizer_path: str | None = None,
        template: ChatTemplate | None = None,
        **options
    ) -> "ChatFormatter":
        """Load a tokenizer, mark its special tokens for escaping and add the template's markers."""
        template = template or ChatTemplate()
        tokenizer = load_tokenizer(read_tokenizer(tokenizer_path))
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        reserved = (
            *template.reserved,
            *(token.content for token in added_tokens if token.special),
        )
        tokenizer.add_special_tokens(template.control_strings)
        return cls(tokenizer.to_str(), replace(template, reserved=reserved), **options)

    def format(self, turns: DataFrame) -> DataFrame:
        """Format rows of `conv_id`, `turn`, `role` and `text`; other columns are ignored.

        Returns `conv_id`, the rendered `text`, its `token_ids` and a per-token `loss_mask`. Each
        conversation is normally one record with a null `section`. Oversized ones are split across
        tasks; concatenating their records by `section` and `part` gives the same token sequence.

        Null roles and texts are treated as empty. Rows are sorted by turn (nulls last), then role
        and text. All rows sharing a turn number are kept, including duplicates. Rows with a null
        `conv_id` form one conversation. Empty input produces empty output.
        """
        role = F.coalesce(F.col("role"), F.lit(""))
        normalized = turns.select(
            F.col("conv_id").cast("long"),
            "turn",
            role.alias("role"),
            text_or_empty().alias("text"),
        )
        partition_keys = ["conv_id", "section"]
        sort_columns = [F.asc_nulls_last("turn"), "role", "text"]
        ordered = repartition_and_sort(
            self._in_sections(normalized), partition_keys, *sort_columns
        )
        return map_batches(ordered, self._format_batches, _FORMATTED_SCHEMA)

    def read_back(self, formatted: DataFrame) -> DataFrame:
        """Decode each record for auditing into its `turns` and the `loss_text` its mask selects."""
        return map_batches(formatted.drop("text"), self._read_batches, _DECODED_SCHEMA)

    def _in_sections(self, turns: DataFrame) -> DataFrame:
        """Split oversized conversations into equal-width buckets by turn number."""
        size = F.sum(F.length("role") + F.length("text") + _CHARS_PER_TURN)
        stats = turns.groupBy("conv_id").agg(
            F.ceil(size / self.max_chars).alias("sections"),
            F.min("turn").cast("double").alias("first"),
            F.max("turn").cast("double").alias("last"),
        )
        oversized = materialize(
            stats.where(F.col("sections") > 1), "overlong-conversations"
        )
        bucket = F.width_bucket("turn", "first", F.col("last") + 1, "sections")
        section = F.coalesce(bucket, F.col("sections") + 1).alias("section")
        joined = join_null_safe(
            turns, broadcast_if_small(oversized), ["conv_id"], "left"
        )
        return joined.select(*turns.columns, section)

    def _format_batches(self, batches: Batches) -> Batches:
        blocks = records_to_batches(
            self._rendered(batches), _RENDERED_SCHEMA, lambda row: len(row["text"])
        )
        return (self._encoded(block) for block in blocks if len(block))

    def _rendered(self, batches: Batches) -> Iterator[dict]:
        """Yield each record's text and the alternating start/end offsets of its trained spans."""
        for (conv_id, section), rows in groupby(
            records(batches), itemgetter("conv_id", "section")
        ):
            for part, turns in enumerate(
                self._parts(map(itemgetter("role", "text"), rows))
            ):
                text, spans = self.template.render(turns)
                span_offsets = [
                    offset
                    for (role, _), (start, text_end, turn_end) in zip(turns, spans)
                    if role in self.trained_roles
                    for offset in (
                        start,
                        turn_end if self.train_on_closer else text_end,
                    )
                ]
                yield dict(
                    zip(
                        _RENDERED_SCHEMA.names,
                        (conv_id, section, part, text, span_offsets),
                    )
                )

    def _parts(self, turns: Iterable[Turn]) -> Iterator[list[Turn]]:
        part, part_size = [], 0
        for role, text in turns:
            turn_size = len(role) + len(text) + _CHARS_PER_TURN
            if part and part_size + turn_size > self.max_chars:
                yield part
                part, part_size = [], 0
            part.append((role, text))
            part_size += turn_size
        yield part

    def _encoded(self, block: pa.RecordBatch) -> pa.RecordBatch:
        """Encode a block of records, using block-level offsets to search all spans at once."""
        texts = block["text"].to_pylist()
        span_offsets = block["trained_edges"]
        encoder = shared_encoder(self.definition)
        ids, counts, (token_starts, token_ends) = encoder.encode_with_offsets(texts)
        text_starts = lengths_to_offsets(list(map(len, texts)))
        block_offsets = (
            span_offsets.flatten().to_numpy()
            + text_starts[span_offsets.value_parent_indices().to_numpy()]
        )
        mask_starts = np.searchsorted(token_ends, block_offsets[0::2], "right")
        mask_ends = np.searchsorted(token_starts, block_offsets[1::2])
        mask = np.zeros(len(ids), bool)
        mask[concat_ranges(mask_starts, mask_ends - mask_starts)] = True
        record_offsets = lengths_to_offsets(counts)
        list_columns = [
            pa.ListArray.from_arrays(record_offsets, values)
            for values in (ids.astype(np.int32), mask)
        ]
        return pa.record_batch(
            [*block.drop_columns("trained_edges").columns, *list_columns],
            _FORMATTED_SCHEMA,
        )

    def _read_batches(self, batches: Batches) -> Batches:
        blocks = (
            batch[start : start + _RECORDS_PER_DECODE]
            for batch in batches
            for start in range(0, len(batch), _RECORDS_PER_DECODE)
        )
        decoded = (record for block in blocks for record in self._decoded(block))
        return records_to_batches(
            decoded, _DECODED_SCHEMA, itemgetter("formatted_chars")
        )

    def _decoded(self, batch: pa.RecordBatch) -> Iterator[dict]:
        decode = shared_encoder(self.definition).decode
        ids = batch["token_ids"].flatten().to_numpy()
        mask = batch["loss_mask"].flatten().to_numpy(zero_copy_only=False)
        record_offsets = lengths_to_offsets(
            batch["token_ids"].value_lengths().to_numpy()
        )
        texts = decode(ids, record_offsets)
        loss_texts = decode(ids[mask], lengths_to_offsets(mask)[record_offsets])
        for position, text, loss_text in zip(
            records([batch.select(list(_POSITION_FIELDS))]), texts, loss_texts
        ):
            yield position | {
                "formatted_chars": len(text),
                "turns": list(self.template.parse(text)),
                "loss_text": self.template.unescape(loss_text),
            }
