"""Parse formatted windows to verify that no turn was lost, modified or trained on twice."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from shelfcast.llm.chat_template import parse_turns, unescape

_ROWS_PER_BATCH = 10_000
_AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_windows": pa.int64(),
    }
)


def audit_windows(windows_df: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests of each conversation's turns and loss span text.

    Single-window conversations are audited before the shuffle. Partial digests cannot be merged,
    so other conversations' windows are partitioned by ``conv_id`` and hashed one batch at a time.
    """
    window_type = pa.struct(to_arrow_schema(windows_df.schema.toNullable()))
    shuffle_schema = pa.schema(
        {
            "conv_id": pa.int64(),
            "window": window_type,
            "audit": pa.struct(_AUDIT_SCHEMA),
        }
    )

    def audit_map_side(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [*map(_audit_if_single_window, batch.to_pylist())], shuffle_schema
            )

    def audit_reduce_side(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        audits = (
            _finalize_audit(group) for _, group in groupby(rows, itemgetter("conv_id"))
        )
        while chunk := list(islice(audits, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, _AUDIT_SCHEMA)

    return (
        windows_df.mapInArrow(audit_map_side, from_arrow_schema(shuffle_schema))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "window.first_turn")
        .mapInArrow(audit_reduce_side, from_arrow_schema(_AUDIT_SCHEMA))
    )


def _audit_if_single_window(window: dict) -> dict:
    conv_id = window["conv_id"]
    if window["first_turn"] == 0 and window["is_last"]:
        return {"conv_id": conv_id, "audit": _audit_conversation(conv_id, [window])}
    return {"conv_id": conv_id, "window": window}


def _finalize_audit(rows: Iterator[dict]) -> dict:
    first_row = next(rows)
    return first_row["audit"] or _audit_conversation(
        first_row["conv_id"], map(itemgetter("window"), chain([first_row], rows))
    )


def _audit_conversation(conv_id: int | None, windows: Iterable[dict]) -> dict:
    counts = dict.fromkeys(["n_turns", "loss_chars", "formatted_chars", "n_windows"], 0)
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    for window in windows:
        counts["n_windows"] += 1
        counts["formatted_chars"] += len(window["text"])
        for role, text in islice(
            parse_turns(window["text"]), window["n_repeated"], None
        ):
            counts["n_turns"] += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in window["loss_spans"]:
            target = unescape(window["text"][span["start"] : span["end"]])
            counts["loss_chars"] += len(target)
            loss_hash.update(target.encode())
    return counts | dict(
        conv_id=conv_id,
        turns_sha256=turns_hash.hexdigest(),
        loss_sha256=loss_hash.hexdigest(),
    )
