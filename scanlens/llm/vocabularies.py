"""A common interface to public tokenizer files, for batch token counting and finding a text's boundary tokens."""

import json
import os
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scanlens.llm.tokens import slices, text_chunks

_BYTES_PER_WORD_LIST = 32 << 20

# Tokenizer steps for which whitespace produces no tokens and no context carries across it.
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORD_SPLITTERS = [
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
]


class Token(NamedTuple):
    """A token with its code point offsets. ``firm`` marks its start as a safe splice point."""

    id: int
    start: int
    stop: int
    begins_word: bool
    firm: bool


def _build_tokens(
    text: str,
    offset: int,
    raw_tokens: Iterable[tuple[int, tuple[int, int], bool]],
    in_words: bool,
) -> Iterator[Token]:
    """Build tokens from ids, offsets and word-start flags. None is ``firm`` mid-character or at a combining mark."""
    max_stop = 0
    for token_id, (start, stop), begins_word in raw_tokens:
        at_char_boundary = max_stop <= start < stop and not unicodedata.combining(
            unicodedata.normalize("NFKD", text[start])[0]
        )
        yield Token(
            token_id,
            offset + start,
            offset + stop,
            begins_word,
            at_char_boundary and (begins_word or in_words),
        )
        max_stop = max(max_stop, stop)


class Encoder:
    """Encodes texts without BOS/EOS tokens, truncation or padding."""

    # Maximum context, in characters, used by any tokenizer rule other than a merge.
    context = 16

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text, encoded independently."""
        return np.array(
            [count for chunk in text_chunks(texts) for count in self._lengths(chunk)],
            np.int64,
        )

    def edges(
        self, text: str, offset: int, head: int, tail: int
    ) -> tuple[list[Token], list[Token]]:
        """Return the tokens within the first ``head`` and last ``tail`` characters of a text starting at ``offset``."""
        head_tokens, tail_tokens = self._covering(text, offset, head, tail)
        return (
            [token for token in head_tokens if token.stop <= offset + head],
            [
                token
                for token in tail_tokens
                if token.start >= offset + len(text) - tail
            ],
        )

    def _covering(
        self, text: str, offset: int, head: int, tail: int
    ) -> tuple[list[Token], list[Token]]:
        tokens = self._tokens(text, offset)
        return tokens, tokens


class _JsonEncoder(Encoder):
    def __init__(self, content: bytes):
        from tokenizers import Tokenizer, models

        self._tokenizer = tokenizer = Tokenizer.from_buffer(content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self.context = max([self.context, *map(len, added_tokens)])
        self._merges_pairs = isinstance(tokenizer.model, models.BPE)
        splitter, *remaining_steps = self._steps(tokenizer.pre_tokenizer) or [None]
        self._word_by_word = (
            all(
                step in _LOCAL_NORMALIZERS for step in self._steps(tokenizer.normalizer)
            )
            and splitter in _WORD_SPLITTERS
            and all(step["type"] == "ByteLevel" for step in remaining_steps)
            and all(token.split() == [token] for token in added_tokens)
        )

    @staticmethod
    def _steps(stage) -> list[dict]:
        config = (
            json.loads(stage.__getstate__())
            if stage is not None
            else {"normalizers": []}
        )
        return config.get("normalizers", config.get("pretokenizers", [config]))

    def _lengths(self, texts: list[str]) -> Iterable[int]:
        return map(
            len, self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        )

    def _tokens(self, text: str, offset: int) -> list[Token]:
        encoded = self._tokenizer.encode(text, add_special_tokens=False)
        begins_word = (
            word_id != prev_word_id
            for prev_word_id, word_id in pairwise([-1, *encoded.word_ids])
        )
        return list(
            _build_tokens(
                text,
                offset,
                zip(encoded.ids, encoded.offsets, begins_word),
                self._merges_pairs,
            )
        )

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Count tokens per text, encoding each distinct word once per batch if words tokenize independently."""
        if not self._word_by_word:
            return super().counts(texts)
        totals = []
        for batch in slices(texts, _BYTES_PER_WORD_LIST):
            words_by_text = pc.ascii_split_whitespace(batch)
            words = words_by_text.flatten().dictionary_encode()
            lengths = super().counts(words.dictionary)[words.indices.to_numpy()]
            totals.append(
                np.bincount(words_by_text.value_parent_indices(), lengths, len(batch))
            )
        return np.concatenate(totals).astype(np.int64)

    def _covering(
        self, text: str, offset: int, head: int, tail: int
    ) -> tuple[list[Token], list[Token]]:
        head_end = text.find(" ", head)
        tail_start = text.rfind(" ", 0, len(text) - tail)
        if not (self._word_by_word and 0 <= head_end <= tail_start):
            return super()._covering(text, offset, head, tail)
        return self._tokens(text[:head_end], offset), self._tokens(
            text[tail_start:], offset + tail_start
        )


class _SentencePieceEncoder(Encoder):
    def __init__(self, content: bytes):
        from sentencepiece import SentencePieceProcessor

        self._processor = processor = SentencePieceProcessor(model_proto=content)
        self._pieces = [
            "" if processor.is_byte(n) else processor.id_to_piece(n)
            for n in range(len(processor))
        ]
        self._joinable = {
            left + right for piece in self._pieces for left, right in pairwise(piece)
        }

    def _lengths(self, texts: list[str]) -> Iterable[int]:
        return map(len, self._processor.encode(texts, num_threads=1))

    def _tokens(self, text: str, offset: int) -> list[Token]:
        """Tokenize a text, marking a word boundary between characters never adjacent in any vocabulary piece."""
        encoded = self._processor.encode(text, out_type="offset_mapping")
        pieces = ["", *(self._pieces[token_id] for token_id in encoded["ids"])]
        begins_word = (
            left[-1:] + right[:1] not in self._joinable
            for left, right in pairwise(pieces)
        )
        return list(
            _build_tokens(
                text,
                offset,
                zip(encoded["ids"], encoded["offsets"], begins_word),
                in_words=False,
            )
        )


_ENCODERS = {".json": _JsonEncoder, ".model": _SentencePieceEncoder}


@dataclass(frozen=True)
class Vocabulary:
    """The content of a tokenizer file, serialized with each task so executors don't need the file."""

    ending: str
    content: bytes

    @classmethod
    def read(cls, path: str | Path) -> "Vocabulary":
        """Read a Hugging Face tokenizers ``.json`` file or a SentencePiece ``.model`` file."""
        path = Path(path)
        if path.suffix not in _ENCODERS:
            raise ValueError(f"{path.name} ends in none of {', '.join(_ENCODERS)}.")
        return cls(path.suffix, path.read_bytes())

    def encoder(self) -> Encoder:
        """Create an encoder that is single-threaded by default, since Spark already runs one task per core."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return _ENCODERS[self.ending](self.content)
