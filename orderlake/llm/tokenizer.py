"""BPE tokenizer wrapper that encodes each distinct word once instead of encoding full texts."""

from __future__ import annotations

import os
import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from orderlake.llm import texts as tx
from orderlake.llm.pre_tokens import SPECIAL_TOKEN_MARKER, PreTokenizer

_CACHE_BYTES = 48 << 20
_CACHE_ENTRY_BYTES = 140
_WORDS_PER_BATCH = 4096
_PROBE_TEXT = "It's  a\ttest,\n\n12 e\u0301 \u0301x.\r\n\u00a0 ΟΔΟΣ. Ünï 字 — end \n"


class BpeTokenizer:
    """Tokenizer built from a ``tokenizers`` JSON definition.

    It does not truncate, pad or add special tokens, but special token strings within a text are
    encoded as special tokens. The definition is serialized with the tasks, so executors need the
    library but not the file. Token IDs are stored as packed bytes of :attr:`id_type`.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._ids = _WordCache()
        self._pre_tokens = _WordCache()
        probe = pa.array([_PROBE_TEXT])
        if (
            self.encode(probe)[0].as_py()
            != self.encode_whole([_PROBE_TEXT.encode()])[0]
        ):
            raise ValueError(
                "This tokenizer's tokens cross white space or depend on position."
            )

    def __reduce__(self):
        return type(self), (self._definition,)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> BpeTokenizer:
        """Load the definition from a local file on the driver or any URL that Spark can read."""
        if "://" in path:
            return cls(spark.read.text(path, wholetext=True).first().value)
        with open(path, encoding="utf-8") as file:
            return cls(file.read())

    def per_worker(self, spark: SparkSession) -> Callable[[], BpeTokenizer]:
        """Return a getter for the worker-local tokenizer, so tasks reuse its word caches."""
        broadcast = spark.sparkContext.broadcast({"definition": self._definition})
        cls = type(self)

        def get_tokenizer() -> BpeTokenizer:
            if "tokenizer" not in broadcast.value:
                broadcast.value["tokenizer"] = cls(broadcast.value["definition"])
            return broadcast.value["tokenizer"]

        return get_tokenizer

    @cached_property
    def library(self):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def pre_tokenizer(self) -> PreTokenizer:
        return PreTokenizer(self.library)

    @cached_property
    def id_type(self) -> np.dtype:
        return np.dtype("<u2" if len(self._tokens) <= 1 << 16 else "<u4")

    @cached_property
    def _tokens(self) -> pa.Array:
        ids = range(max(self.library.get_vocab().values()) + 1)
        return pa.array(map(self.library.id_to_token, ids), pa.large_string())

    def words(self, texts: pa.Array) -> tx.Words:
        """Split ``texts`` at pre-token boundaries without normalizing them."""
        data, bounds = tx.to_flat_buffer(texts)
        word_offsets = self.pre_tokenizer.cuts(data, bounds)
        return tx.Words(
            tx.from_flat_buffer(data, word_offsets),
            np.searchsorted(word_offsets, bounds),
        )

    def pre_tokens(self, texts: pa.Array) -> tx.Words:
        """Return the normalized pre-tokens of ``texts``, exactly as the model receives them."""
        words = self.words(texts)
        indices, distinct = words.numbered()
        cached = self._pre_tokens.get(
            distinct, lambda misses: map(self.pre_tokenizer.pre_tokens, misses)
        )
        lists = pa.array(cached, pa.large_list(pa.large_binary())).take(indices)
        return tx.Words(lists.flatten(), lists.offsets.to_numpy()[words.bounds])

    def count(self, pre_tokens: Iterable[bytes]) -> list[int]:
        """Return the token count for each pre-token produced by :meth:`pre_tokens`."""
        tokenize = self.library.model.tokenize
        return [
            1 if word.startswith(SPECIAL_TOKEN_MARKER) else len(tokenize(word.decode()))
            for word in pre_tokens
        ]

    def encode_whole(self, texts: Sequence[bytes]) -> list[bytes]:
        """Encode each full text directly with the library, bypassing the word cache."""
        return [
            np.array(enc.ids, self.id_type).tobytes() for enc in self._encodings(texts)
        ]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text by concatenating the cached token IDs of its words."""
        words = self.words(texts)
        indices, distinct = words.numbered()
        ids = pa.array(self._ids.get(distinct, self._encode_words), pa.large_binary())
        data, bounds = tx.to_flat_buffer(ids.take(indices))
        return tx.from_flat_buffer(data, bounds[words.bounds])

    def decode(self, ids: pa.LargeListArray) -> pa.Array:
        """Decode each list of token IDs to text, including special tokens."""
        if self.library.decoder is not None:
            texts = self.library.decode_batch(
                ids.to_pylist(), skip_special_tokens=False
            )
            return pa.array(texts, pa.large_string())
        tokens = pa.LargeListArray.from_arrays(
            ids.offsets, self._tokens.take(ids.values)
        )
        return pc.binary_join(tokens, pa.scalar(" ", pa.large_string()))

    def _encode_words(self, words: list[bytes]) -> Iterator[bytes]:
        """Encode like :meth:`encode_whole`, but skip the library's offset and mask computation."""
        pre_tokenize = self.pre_tokenizer.pre_tokens
        tokenize = self.library.model.tokenize
        pack_format = f"<%d{self.id_type.char}"
        for word in words:
            ids = []
            for pre_token in pre_tokenize(word):
                if pre_token.startswith(SPECIAL_TOKEN_MARKER):
                    ids.append(
                        self.library.token_to_id(
                            pre_token.removeprefix(SPECIAL_TOKEN_MARKER).decode()
                        )
                    )
                else:
                    ids += [token.id for token in tokenize(pre_token.decode())]
            yield struct.pack(pack_format % len(ids), *ids)

    def _encodings(self, texts: Sequence[bytes]):
        for start in range(0, len(texts), _WORDS_PER_BATCH):
            strings = [
                text.decode() for text in texts[start : start + _WORDS_PER_BATCH]
            ]
            yield from self.library.encode_batch_fast(strings, add_special_tokens=False)


class _WordCache:
    """Per-word result cache that is cleared when its estimated size exceeds the memory limit."""

    def __init__(self) -> None:
        self._known: dict[bytes, object] = {}
        self._bytes = 0

    def get(
        self, distinct_words: pa.Array, compute: Callable[[list[bytes]], Iterable]
    ) -> list:
        if self._bytes > _CACHE_BYTES:
            self._known, self._bytes = {}, 0
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        misses = [word for word in words if word not in self._known]
        self._known.update(zip(misses, compute(misses)))
        self._bytes += _CACHE_ENTRY_BYTES * len(misses) + 2 * sum(map(len, misses))
        return list(map(self._known.__getitem__, words))
