"""Suffix arrays against plain sorting."""

from __future__ import annotations

import random

import numpy as np

from cadence.llm.suffix_order import string_numbers, suffix_order


def test_equals_sorted_suffixes():
    rng = random.Random(1)
    texts = [b"", b"\0", b"\xff\xff", b"a" * 300, b"ab" * 150, b"banana" * 40]
    texts += [bytes(rng.choices([0, 97, 98, 255][:rng.randint(1, 4)], k=rng.randint(0, 40))) for _ in range(2000)]
    for text in texts:
        assert suffix_order(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_numbers_tell_strings_apart():
    text = bytes(random.Random(2).choices(b"ab", k=500))
    starts = np.arange(3, 490)
    numbers = string_numbers(text, starts, 7)
    strings = [text[i:i + 7] for i in starts]
    assert len(set(zip(numbers.tolist(), strings, strict=True))) == len(set(strings)) == len(set(numbers.tolist()))
