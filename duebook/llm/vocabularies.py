"""Tokenizer files, read once on the driver and sent to the executors as bytes."""

import base64
import os
from dataclasses import dataclass, field
from pathlib import Path

import tiktoken

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Pre-tokenization regex for byte-level BPE vocabularies. Rank files don't include it.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@dataclass(frozen=True)
class Vocabulary:
    suffix: str
    content: bytes = field(repr=False)

    @classmethod
    def read(cls, path: str | os.PathLike) -> "Vocabulary":
        """Read a tokenizer file. Relative paths are resolved against ``TOKENIZER_DIR`` if it is set."""
        file_path = Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, "")) / path
        return cls(file_path.suffix, file_path.read_bytes())

    def as_tiktoken(self) -> tiktoken.Encoding:
        if self.suffix != ".tiktoken":
            raise ValueError(f"a .tiktoken rank file is needed, not {self.suffix}")
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self.content.splitlines())
        }
        return tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
