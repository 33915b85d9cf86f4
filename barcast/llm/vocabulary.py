"""Load published tokenizer vocabularies: `.tiktoken` ranks, `tokenizers` JSON or a SentencePiece `.model`."""

import base64
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa

from barcast.llm.token_cache import SEPARATOR, TokenCache

DEFAULT_FILE = "byte_bpe_50k.tiktoken"
MAX_FILE_BYTES = 64 << 20
END_OF_TEXT = "<|endoftext|>"
# Pre-tokenization pattern for byte-level BPE vocabularies of about 50,000 tokens. Alternatives that need no
# lookahead are grouped so the regex engine can try them all in one step.
SPLIT_PATTERN = r"""(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""


@dataclass(frozen=True)
class Tokenizer:
    """A batch encoder and single-sequence decoder. Special token strings in the input are encoded as ordinary text."""

    encode: Callable[[pa.Array], list[Sequence[int]]]
    decode: Callable[[list[int]], str]
    end_id: int
    id_count: int

    @property
    def id_type(self) -> np.dtype:
        """The smallest little-endian dtype that fits every token id."""
        return np.dtype("<u2" if self.id_count <= 1 << 16 else "<u4")


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a vocabulary file, shipped to executors so they do not need a local copy."""

    suffix: str
    content: bytes
    split_pattern: str = SPLIT_PATTERN
    end_token: str = END_OF_TEXT

    @classmethod
    def read(cls, path: str | None = None, **options: str) -> "Vocabulary":
        """Read the vocabulary file at `path`, defaulting to the byte-level vocabulary in `TOKENIZER_DIR`."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("give the path of a vocabulary file, or set TOKENIZER_DIR")
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        if (
            file.suffix not in (".tiktoken", ".json", ".model")
            or file.stat().st_size > MAX_FILE_BYTES
        ):
            raise ValueError(
                f"{file} is not a .tiktoken, .json or .model file of at most {MAX_FILE_BYTES} bytes"
            )
        return cls(file.suffix, file.read_bytes(), **options)

    def load(self) -> Tokenizer:
        """Build a tokenizer for this vocabulary, importing only the library its format requires."""
        return {
            ".tiktoken": self._from_ranks,
            ".json": self._from_json,
            ".model": self._from_pieces,
        }[self.suffix]()

    def _from_ranks(self) -> Tokenizer:
        import tiktoken

        lines = (line.split() for line in self.content.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        end_id = max(ranks.values()) + 1
        encoding = tiktoken.Encoding(
            "corpus",
            pat_str=self.split_pattern,
            mergeable_ranks=ranks,
            special_tokens={SEPARATOR: end_id},
        )
        if self.split_pattern == SPLIT_PATTERN:
            encode = TokenCache(
                partial(encoding.encode_to_numpy, allowed_special="all"), end_id
            )
        else:
            encode = _make_batch_encoder(encoding.encode_ordinary)
        return Tokenizer(encode, encoding.decode, end_id, end_id + 1)

    def _from_json(self) -> Tokenizer:
        import tokenizers

        model = tokenizers.Tokenizer.from_buffer(self.content)
        model.encode_special_tokens = True
        model.no_truncation()
        model.no_padding()
        end_id = model.token_to_id(self.end_token)
        if end_id is None:
            raise ValueError(f"the vocabulary has no token {self.end_token}")
        encode = _make_batch_encoder(
            lambda text: model.encode(text, add_special_tokens=False).ids
        )
        return Tokenizer(encode, model.decode, end_id, model.get_vocab_size())

    def _from_pieces(self) -> Tokenizer:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=self.content)
        return Tokenizer(
            _make_batch_encoder(model.encode),
            model.decode,
            model.eos_id(),
            model.vocab_size(),
        )


def _make_batch_encoder(
    encode: Callable[[str], Sequence[int]],
) -> Callable[[pa.Array], list[Sequence[int]]]:
    return lambda texts: list(map(encode, texts.to_pylist()))
