"""Batch many small NumPy records into few shuffle rows: one row (parcel) per sender and destination address."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickwire.llm.ragged import (
    binary_array,
    to_byte_buffers,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)

PARCELS_SCHEMA = "address int, sender int, kind string, records int, payload binary"
# Smaller payloads are left uncompressed, which avoids a Python call per parcel.
_COMPRESSION_THRESHOLD_BYTES = 2048


def _compress(records: np.ndarray) -> bytes:
    columnar_bytes = b"".join(records[name].tobytes() for name in records.dtype.names)
    return pa.Codec("zstd", compression_level=3).compress(columnar_bytes, asbytes=True)


def _decompress(payload: pa.Buffer, out: np.ndarray) -> None:
    columnar_bytes = pa.decompress(payload, out.nbytes, "zstd")
    for name, (field_dtype, field_offset) in out.dtype.fields.items():
        out[name] = np.frombuffer(
            columnar_bytes, field_dtype, len(out), field_offset * len(out)
        )


def pack(
    kind: str, records: np.ndarray, addresses: np.ndarray, sender: int
) -> pa.Table:
    """Serialize a structured array into a PARCELS_SCHEMA table with one row per address."""
    order = np.argsort(addresses, kind="stable")
    records, addresses = records[order], addresses[order]
    offsets = np.append(np.flatnonzero(run_start_mask(addresses)), len(records))
    counts = np.diff(offsets)
    is_large = counts * records.itemsize >= _COMPRESSION_THRESHOLD_BYTES
    small_indices = np.flatnonzero(~is_large)
    large_indices = np.flatnonzero(is_large)
    payloads = [
        binary_array(records, offsets).take(small_indices).cast(pa.binary()),
        pa.array(
            [_compress(records[offsets[i] : offsets[i + 1]]) for i in large_indices],
            pa.binary(),
        ),
    ]
    parcel_indices = np.concatenate([small_indices, large_indices])
    return pa.table(
        {
            "address": addresses[offsets[parcel_indices]].astype(np.int32),
            "sender": np.full(len(parcel_indices), sender, np.int32),
            "kind": pa.repeat(kind, len(parcel_indices)),
            "records": counts[parcel_indices].astype(np.int32),
            "payload": pa.concat_arrays(payloads),
        }
    )


def unpack(
    parcels: pa.Table, kind: str, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize the parcels of the given kind, returning the records and each record's sender."""
    parcels = parcels.filter(pc.equal(parcels["kind"], kind)).sort_by("sender")
    counts = parcels["records"].to_numpy()
    payloads = parcels["payload"]
    offsets = lengths_to_offsets(counts)
    records = np.empty(offsets[-1], dtype)
    is_small = counts.astype(np.int64) * dtype.itemsize < _COMPRESSION_THRESHOLD_BYTES
    records[concat_ranges(offsets[:-1][is_small], counts[is_small])] = to_byte_buffers(
        payloads.filter(is_small)
    )[0].view(dtype)
    for i in np.flatnonzero(~is_small):
        _decompress(payloads[i].as_buffer(), records[offsets[i] : offsets[i + 1]])
    return records, np.repeat(parcels["sender"].to_numpy(), counts)
