"""Turning texts into token ids with the ``tokenizers`` library, inside a task."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from studyloom.llm.words import offsets, encode_utf8

# The remembered pieces are forgotten when they and their ids outgrow this.
_MEMORY_BYTES = 1 << 26
_PIECES_PER_CALL = 10_000
_IDS = pa.list_(pa.int32())
_WORD_END = re.compile(r"[\s,.]")


class Encoder:
    """Encodes texts as the tokenizer does, but asks it only once about a word that recurs.

    A byte-level tokenizer never merges a word with the white space, comma or full stop after it, so
    a text can be cut there into independent pieces. For any other tokenizer it stays in one piece.
    """

    def __init__(self, definition: str, end_id: int) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _respects_word_boundaries(self._tokenizer)
        self._end_id = end_id
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text, followed by the end id; null is empty."""
        raw = encode_utf8(texts)
        data = b"".join(raw)
        text_starts = offsets([len(text) for text in raw])
        is_cut = (
            _find_word_ends(data) if self._by_word else np.zeros(len(data) + 1, bool)
        )
        is_cut[text_starts] = True
        cuts = np.flatnonzero(is_cut)
        buffers = [None, pa.py_buffer(cuts), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, buffers)

        by_piece = self._look_up(pieces)
        starts = by_piece.offsets.to_numpy()[np.searchsorted(cuts, text_starts)]
        ids = np.insert(by_piece.flatten().to_numpy(), starts[1:], self._end_id)
        return pa.ListArray.from_arrays(
            starts + np.arange(len(starts), dtype=np.int32), ids
        )

    def _look_up(self, pieces: pa.Array) -> pa.ListArray:
        if self._pieces.nbytes + self._ids.nbytes > _MEMORY_BYTES:
            self._forget()
        coded = pc.dictionary_encode(pieces)
        # The remembered pieces are searched for among the wanted ones, which are far fewer.
        wanted = pc.index_in(self._pieces, coded.dictionary)
        slots = np.full(len(coded.dictionary), -1)
        slots[wanted.drop_null().to_numpy()] = pc.indices_nonzero(
            wanted.is_valid()
        ).to_numpy()
        new = np.flatnonzero(slots < 0)
        slots[new] = len(self._pieces) + np.arange(len(new))
        self._learn(coded.dictionary.take(new))
        return self._ids.take(slots).take(coded.indices)

    def _learn(self, pieces: pa.Array) -> None:
        ids = [self._ids]
        for start in range(0, len(pieces), _PIECES_PER_CALL):
            some = pieces[start : start + _PIECES_PER_CALL].to_pylist()
            texts = [piece.decode(errors="replace") for piece in some]
            encodings = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            ids.append(pa.array([encoding.ids for encoding in encodings], _IDS))
        self._pieces, self._ids = pa.concat_arrays(
            [self._pieces, pieces]
        ), pa.concat_arrays(ids)

    def _forget(self) -> None:
        self._pieces, self._ids = pa.array([], pa.large_binary()), pa.array([], _IDS)


def _respects_word_boundaries(tokenizer: Tokenizer) -> bool:
    """Whether nothing in the tokenizer looks across the end of a word."""
    splitter = tokenizer.pre_tokenizer
    added = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(splitter, pre_tokenizers.ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
        and not any(token.rstrip or _WORD_END.search(token.content) for token in added)
    )


def _find_word_ends(data: bytes) -> np.ndarray:
    """The places where a space or line feed follows a character that is surely not white space.

    Those are the visible ASCII characters, and the two-byte ones from U+00C0 on. A comma or a full
    stop ends a word too, but only after an ASCII letter.
    """
    octets = np.frombuffer(b"\0\0" + data + b"\0", np.uint8)
    second_last = octets[:-2]
    last = octets[1:-1]
    following = octets[2:]
    visible = ((last > 0x20) & (last < 0x7F)) | (
        (second_last >= 0xC3) & (second_last <= 0xDF)
    )
    letter = (last | np.uint8(0x20)) - np.uint8(ord("a")) < 26
    spaced = visible & ((following == ord(" ")) | (following == ord("\n")))
    return spaced | (letter & ((following == ord(",")) | (following == ord("."))))
