"""Static range coding of token ids in independent, interleaved blocks.

One frequency table, shared by all blocks, gives every id that occurs a share
of ``2**SCALE`` slots.  A block holds up to ``BLOCK`` ids, dealt in turn to
``LANES`` coder states that write to one common stream of 32-bit words, so
that numpy advances all lanes of all blocks of a batch in each step.  A block
starts with its lane states and can be decoded alone.
"""

from __future__ import annotations

import numpy as np

SCALE, LANES, BLOCK = 20, 8, 4096
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)


class FrequencyTable:
    """Slot shares of ids, from their counts; ids that never occur have none."""

    def __init__(self, ids: np.ndarray, counts: np.ndarray, size: int):
        total = 1 << SCALE
        if len(ids) > total // 2:
            raise ValueError(f"{len(ids)} different ids need a larger scale than {SCALE}")
        share = np.maximum(1, np.floor(counts / max(1, counts.sum()) * total)).astype(np.int64)
        # the most frequent ids give or take what rounding left over
        for k in np.argsort(-share, kind="stable"):
            rest = total - int(share.sum())
            if rest >= 0:
                share[k] += rest
                break
            share[k] = max(1, share[k] // 2, share[k] + rest)
        self.freq = np.zeros(size, np.uint64)
        self.freq[ids] = share
        self.start = np.cumsum(self.freq, dtype=np.uint64) - self.freq
        self.symbol = np.repeat(np.arange(size, dtype=np.uint32), self.freq.astype(np.int64))


def _grid(lengths: np.ndarray) -> tuple[np.ndarray, int]:
    steps = -(-lengths // LANES)
    return steps, int(steps.max(initial=0))


def encode_blocks(blocks: list[np.ndarray], table: FrequencyTable) -> list[bytes]:
    """Code each array of ids as one block."""
    if not blocks:
        return []
    order = np.argsort([-len(b) for b in blocks], kind="stable")
    lengths = np.array([len(blocks[k]) for k in order], np.int64)
    steps, most = _grid(lengths)
    ids = np.zeros((len(blocks), most * LANES), np.int32)
    for row, k in enumerate(order):
        ids[row, :lengths[row]] = blocks[k]
    by_step = (len(blocks), most, LANES)
    real = np.ascontiguousarray((np.arange(most * LANES) < lengths[:, None]).reshape(by_step).transpose(1, 0, 2))
    ids = np.ascontiguousarray(ids.reshape(by_step).transpose(1, 0, 2))
    whole = real.all(axis=(1, 2))
    words = np.zeros(ids.shape, np.uint32)
    written = np.zeros(ids.shape, bool)
    state = np.full((len(blocks), LANES), _LOW, np.uint64)
    for t in range(most - 1, -1, -1):
        active = int(np.searchsorted(-steps, -t, "left"))
        symbol, x, used = ids[t, :active], state[:active], real[t, :active]
        freq = np.maximum(table.freq[symbol], np.uint64(1))
        out = x >= freq << np.uint64(63 - SCALE)
        if not whole[t]:
            out &= used
        words[t, :active] = x
        written[t, :active] = out
        x = x >> (out * _WORD)
        high = x // freq
        coded = (high << np.uint64(SCALE)) + (x - high * freq) + table.start[symbol]
        state[:active] = coded if whole[t] else np.where(used, coded, x)
    written = written.transpose(1, 0, 2)
    cuts = np.split(words.transpose(1, 0, 2)[written], np.cumsum(written.sum(axis=(1, 2)))[:-1])
    result: list[bytes] = [b""] * len(blocks)
    for row, k in enumerate(order):
        result[k] = state[row].tobytes() + cuts[row].tobytes()
    return result


def decode_blocks(blocks: list[bytes], lengths: list[int], table: FrequencyTable) -> list[np.ndarray]:
    """The ids of each block, given how many it holds."""
    if not blocks:
        return []
    order = np.argsort([-n for n in lengths], kind="stable")
    count = np.array([lengths[k] for k in order], np.int64)
    steps, most = _grid(count)
    state = np.stack([np.frombuffer(blocks[k], np.uint64, LANES) for k in order])
    sizes = np.array([(len(blocks[k]) - 8 * LANES) // 4 for k in order])
    stream = np.frombuffer(b"".join(blocks[k][8 * LANES:] for k in order) + b"\0" * 4, np.uint32).astype(np.uint64)
    at = np.cumsum(sizes) - sizes
    ids = np.zeros((most, len(blocks), LANES), np.uint32)
    slots = np.uint64((1 << SCALE) - 1)
    for t in range(most):
        active = int(np.searchsorted(-steps, -t, "left"))
        x = state[:active]
        slot = x & slots
        symbol = table.symbol[slot]
        ids[t, :active] = symbol
        x = table.freq[symbol] * (x >> np.uint64(SCALE)) + slot - table.start[symbol]
        # lanes past the end of a block decode idle slots, behind all real ones of the last step
        read = (x < _LOW) & (t * LANES + np.arange(LANES) < count[:active, None])
        upto = np.cumsum(read).reshape(active, LANES)
        before = np.concatenate([[0], upto[:-1, -1]])
        word = stream[(at[:active] - before)[:, None] + upto - 1] * read
        state[:active] = (x << (read * _WORD)) | word
        at[:active] += upto[:, -1] - before
    flat = ids.transpose(1, 0, 2).reshape(len(blocks), -1)
    result: list[np.ndarray] = [np.zeros(0, np.uint32)] * len(blocks)
    for row, k in enumerate(order):
        result[k] = flat[row, :count[row]]
    return result
