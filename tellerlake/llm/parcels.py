"""Pack small integer records into compressed payloads, which are far cheaper to shuffle than one row per record."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

PAYLOAD_SCHEMA = "bucket long, entries long, parcel binary"


def pack_payloads(buckets: np.ndarray, columns: Sequence[np.ndarray]) -> pa.Table:
    """Compress the 64-bit ``columns`` into one payload per consecutive run of equal ``buckets``."""
    starts = np.flatnonzero(np.diff(buckets, prepend=-1))
    sizes = np.diff(starts, append=len(buckets))
    codec = pa.Codec("zstd")

    def compress_run(start: int, size: int) -> bytes:
        values = np.stack(
            [column[start : start + size] for column in columns], dtype=np.int64
        )
        # Byte-shuffle (group bytes by significance) so the high bytes of small integers compress well.
        return codec.compress(
            values.view(np.uint8).reshape(-1, size, 8).transpose(0, 2, 1).tobytes(),
            asbytes=True,
        )

    payloads = pa.array(map(compress_run, starts, sizes), pa.binary())
    return pa.table({"bucket": buckets[starts], "entries": sizes, "parcel": payloads})


def unpack_payloads(payloads: pa.Table, num_columns: int) -> np.ndarray:
    """Decompress and concatenate the output of ``pack_payloads`` into its ``num_columns`` original columns."""
    codec = pa.Codec("zstd")
    chunks = [np.empty((num_columns, 8, 0), np.uint8)]
    for size, payload in zip(
        payloads["entries"].to_pylist(), payloads["parcel"].to_pylist(), strict=True
    ):
        chunks.append(
            np.frombuffer(
                codec.decompress(payload, num_columns * 8 * size), np.uint8
            ).reshape(num_columns, 8, size)
        )
    return (
        np.concatenate(chunks, axis=2).transpose(0, 2, 1).copy().view(np.int64)[:, :, 0]
    )
