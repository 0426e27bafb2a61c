import numpy as np
import pytest

from playledger.llm import varints


def spelled(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + spelled(value >> 7)
    )


@pytest.mark.parametrize("large", [128, 2**14, 2**28 + 5, 2**56 - 1])
def test_converts_only_multibyte_values_when_most_fit_in_one_byte(monkeypatch, large):
    values = np.arange(1_000) % 128
    offsets = np.array([0, 0, 1, 500, 501, 1_000])
    values[[0, 499, 500, 999]] = large, 300, large, large
    original_convert = varints._words_at_every_byte
    converted_sizes = []

    def convert_spy(data, word_type):
        converted_sizes.append(len(data))
        return original_convert(data, word_type)

    monkeypatch.setattr(varints, "_words_at_every_byte", convert_spy)
    packed = varints.pack(values, offsets)
    assert packed.to_pylist() == [
        b"".join(map(spelled, chunk.tolist()))
        for chunk in np.split(values, offsets[1:-1])
    ]
    assert varints.unpack(packed).tolist() == values.tolist()
    assert sum(converted_sizes) < 50
