"""Byte-aligned variable-length integer encoding with separate control bytes (Stream VByte).

Each 32-bit value is stored as one to four little-endian data bytes. Its length minus one occupies two
bits of a control byte, least significant bits first. Because lengths are stored separately from the
data, a 256-entry lookup table can decode an entire block without branching.
"""

import numpy as np

_SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)
_LENGTHS = (np.arange(256)[:, None] >> _SHIFTS & 3) + 1
# For each control byte, a mask of which of its four values' 16 bytes are stored.
_STORED_BYTE_MASKS = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 16)


def count_control_bytes(n_values: int) -> int:
    """Return the number of control bytes needed to encode ``n_values`` values."""
    return (n_values + 3) // 4


def _get_stored_byte_indices(control: np.ndarray, n_values: int) -> np.ndarray:
    return np.flatnonzero(
        _STORED_BYTE_MASKS.take(control, axis=0).ravel()[: 4 * n_values]
    )


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode unsigned 32-bit values, returning the control bytes and the data bytes."""
    values = np.ascontiguousarray(values, "<u4")
    length_codes = np.zeros(4 * count_control_bytes(len(values)), np.uint8)
    for bits in (8, 16, 24):
        length_codes[: len(values)] += values >= 1 << bits
    control = (
        length_codes[0::4]
        | length_codes[1::4] << 2
        | length_codes[2::4] << 4
        | length_codes[3::4] << 6
    )
    return control, values.view(np.uint8).take(
        _get_stored_byte_indices(control, len(values))
    )


def decode(control: np.ndarray, data: np.ndarray, n_values: int) -> np.ndarray:
    """Decode ``n_values`` unsigned 32-bit values from the output of ``encode``."""
    padded_bytes = np.zeros(4 * n_values, np.uint8)
    padded_bytes[_get_stored_byte_indices(control, n_values)] = data
    return padded_bytes.view("<u4")
