"""Run a public tokenizer in Spark tasks: `tokenizers` for .json, `sentencepiece` for .model."""

import hashlib
import importlib
import importlib.metadata
import itertools
import os
import string
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# Token ids are serialized to bytes with this dtype.
TOKEN_ID_DTYPE = np.dtype("<u4")

Encoder = Callable[[list[str]], list[bytes]]

_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 32
_WORDS_PER_CALL = 256
# Lookup tables for UTF-8 byte classes. Non-ASCII whitespace starts with C2, E1, E2 or E3.
_BYTE_VALUES = np.arange(256)
_IS_LETTER = np.isin(_BYTE_VALUES, list(string.ascii_letters.encode()))
_IS_PRINTABLE = (0x20 < _BYTE_VALUES) & (_BYTE_VALUES < 0x80)
_STARTS_NON_WHITESPACE = (0x20 < _BYTE_VALUES) & ~np.isin(
    _BYTE_VALUES, [0xC2, 0xE1, 0xE2, 0xE3]
)


@dataclass(frozen=True)
class Tokenizer:
    """The contents of a vocabulary file and the name of the library that loads it."""

    library: str
    vocabulary: bytes

    @classmethod
    def load(cls, file_name: str, folder: str | None = None) -> "Tokenizer":
        """Load a vocabulary file from a local folder, which defaults to `$TOKENIZER_DIR`."""
        path = Path(
            os.environ["TOKENIZER_DIR"] if folder is None else folder, file_name
        )
        library_by_suffix = {".json": "tokenizers", ".model": "sentencepiece"}
        if path.suffix not in library_by_suffix:
            raise ValueError(f"{path} is neither a .json nor a .model file")
        return cls(library_by_suffix[path.suffix], path.read_bytes())

    @property
    def version(self) -> str:
        """A SHA-256 digest of the vocabulary and the library's name and version."""
        library_version = f"{self.library} {importlib.metadata.version(self.library)}\n"
        return hashlib.sha256(library_version.encode() + self.vocabulary).hexdigest()

    def for_tasks(self, spark: SparkSession) -> Encoder:
        """Return a function that encodes texts without special tokens, padding or truncation.

        The vocabulary is broadcast, so executors do not need the file. Python workers cache
        broadcast values across tasks, so each worker also reuses the encoder it has built.
        """
        broadcast_state = spark.sparkContext.broadcast({"vocabulary": self.vocabulary})
        load_encoder = (
            _load_sentencepiece_encoder
            if self.library == "sentencepiece"
            else _load_huggingface_encoder
        )

        def encode(texts: list[str]) -> list[bytes]:
            state = broadcast_state.value
            if "encoder" not in state:
                state["encoder"] = load_encoder(state["vocabulary"])
            return state["encoder"](texts)

        return encode


def _as_bytes(token_ids: list[int]) -> bytes:
    return np.array(token_ids, TOKEN_ID_DTYPE).tobytes()


def _load_sentencepiece_encoder(vocabulary: bytes) -> Encoder:
    library = importlib.import_module("sentencepiece")
    processor = library.SentencePieceProcessor(model_proto=vocabulary)
    return lambda texts: [_as_bytes(processor.encode(text)) for text in texts]


def _load_huggingface_encoder(vocabulary: bytes) -> Encoder:
    # Disable tokenizer parallelism by default, since Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = importlib.import_module("tokenizers").Tokenizer.from_buffer(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if _is_plain_byte_level_bpe(tokenizer):
        return _CachingEncoder(tokenizer)
    return lambda texts: [_encode(tokenizer, text) for text in texts]


def _encode(tokenizer: Any, text: str | list[str]) -> bytes:
    options = {"is_pretokenized": isinstance(text, list), "add_special_tokens": False}
    return _as_bytes(tokenizer.encode_batch_fast([text], **options)[0].ids)


def _is_plain_byte_level_bpe(tokenizer: Any) -> bool:
    """Return whether the tokenizer is plain byte-level BPE, whose tokens never span words."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    unsupported_options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return (
        tokenizer.normalizer is None
        and (type(pre_tokenizer).__name__, type(model).__name__) == ("ByteLevel", "BPE")
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(getattr(model, option) for option in unsupported_options)
        and None not in map(model.token_to_id, pre_tokenizer.alphabet())
    )


class _CachingEncoder:
    """An encoder that matches the tokenizer's output but encodes each distinct word only once.

    This is several times faster. The cache persists across calls and holds the first words seen,
    which in practice include all frequent words.
    """

    def __init__(self, tokenizer: Any) -> None:
        self._tokenizer = tokenizer
        self._special = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._known = pa.record_batch([pa.array([], pa.binary())] * 2, ["word", "ids"])
        vocabulary = tokenizer.get_vocab(with_added_tokens=False)
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def __call__(self, texts: list[str]) -> list[bytes]:
        is_plain = [not any(token in text for token in self._special) for text in texts]
        word_lists = _split_words(
            [text if plain else "" for text, plain in zip(texts, is_plain)]
        )
        words = word_lists.flatten().dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        encoded_texts = pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids), b""
        ).to_pylist()
        return [
            encoded if plain else _encode(self._tokenizer, text)
            for text, plain, encoded in zip(texts, is_plain, encoded_texts)
        ]

    def _ids_of(self, words: pa.Array) -> pa.Array:
        cache_hits = self._known.filter(pc.is_in(self._known["word"], words))
        cache_misses = words.filter(pc.invert(pc.is_in(words, cache_hits["word"])))
        cache_misses = cache_misses.take(
            pc.sort_indices(_is_single_pretoken(cache_misses))
        )
        batch_starts = range(0, len(cache_misses), _WORDS_PER_CALL)
        batches = (cache_misses.slice(start, _WORDS_PER_CALL) for start in batch_starts)
        ids = pa.array(
            [ids for batch in batches for ids in self._encode_each(batch)], pa.binary()
        )
        new_entries = pa.record_batch([cache_misses, ids], self._known.schema)
        if free_slots := _MAX_CACHED_WORDS - len(self._known):
            cacheable = new_entries.filter(
                pc.less_equal(pc.binary_length(cache_misses), _MAX_CACHED_WORD_LENGTH)
            )
            self._known = pa.concat_batches([self._known, cacheable[:free_slots]])
        lookup = pa.concat_batches([cache_hits, new_entries])
        return lookup["ids"].take(pc.index_in(words, lookup["word"]))

    def _encode_each(self, words: pa.Array) -> list[bytes]:
        """Encode a batch of words, then split the token ids per word using byte lengths."""
        texts = words.cast(pa.string()).to_numpy(False).tolist()
        if _is_single_pretoken(words).false_count:
            ids = _encode(self._tokenizer, texts)
        else:
            # Byte-level BPE maps a space to Ġ and leaves ASCII letters unchanged.
            tokens = map(
                self._tokenizer.model.tokenize,
                [text.replace(" ", "Ġ") for text in texts],
            )
            ids = _as_bytes(
                [token.id for word_tokens in tokens for token in word_tokens]
            )
        token_ends = self._token_bytes[np.frombuffer(ids, TOKEN_ID_DTYPE)].cumsum()
        word_ends = token_ends.searchsorted(
            pc.binary_length(words).to_numpy().cumsum(), "right"
        )
        offsets = [0, *(word_ends * TOKEN_ID_DTYPE.itemsize).tolist()]
        return [ids[start:stop] for start, stop in itertools.pairwise(offsets)]


def _is_single_pretoken(words: pa.Array) -> pa.BooleanArray:
    """Return a mask of the words that can skip pre-tokenization and go straight to the model."""
    return pc.match_substring_regex(words, r"\A ?[A-Za-z]+\z")


def _split_words(texts: list[str]) -> pa.ListArray:
    """Split the UTF-8 bytes of each text at positions where byte-level BPE always splits.

    These are before a space not followed by whitespace, between a letter and a comma or period,
    and after a newline with no whitespace on either side.
    """
    utf8_texts = [text.encode() for text in texts]
    data = np.frombuffer(b"".join(utf8_texts), np.uint8)
    text_offsets = np.cumsum([0, *map(len, utf8_texts)])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True

    def find_interior_positions(char: str) -> np.ndarray:
        positions = np.flatnonzero(data == ord(char))
        return positions[~is_boundary[positions] & ~is_boundary[positions + 1]]

    spaces = find_interior_positions(" ")
    newlines = find_interior_positions("\n")
    punctuation = np.concatenate(
        [find_interior_positions(","), find_interior_positions(".")]
    )
    is_boundary[spaces[_STARTS_NON_WHITESPACE[data[spaces + 1]]]] = True
    is_boundary[punctuation[_IS_LETTER[data[punctuation - 1]]]] = True
    is_boundary[
        newlines[
            _IS_PRINTABLE[data[newlines - 1]]
            & _STARTS_NON_WHITESPACE[data[newlines + 1]]
        ]
        + 1
    ] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.binary(), len(word_offsets) - 1, buffers)
    return pa.ListArray.from_arrays(word_offsets.searchsorted(text_offsets), words)
