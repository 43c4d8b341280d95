"""Review text cleaning and two tokenisation schemes.

*Terms* are used for search and keep digits, accents and inner apostrophes. *Tokens* are used for word
vectors and are sequences of letters with accents stripped.
"""

import unicodedata
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewscope.functions.fields import empty_to_null

MIN_TOKEN_LENGTH, MAX_TOKEN_LENGTH = 2, 15

# Listing a-z first avoids a Unicode category lookup for most characters.
_TERM_RUN = r"[a-z\p{L}\p{M}\p{N}_]++"
_TERM_PATTERN = f"{_TERM_RUN}(?:['’]{_TERM_RUN})*+"
_TOKEN_SEPARATORS = r"[^\p{L}\p{Nl}\p{No}_ ]+"


def single_line(text: Column | str, tab: str = "") -> Column:
    """Remove CR and LF from ``text`` and replace each tab with ``tab``. An empty result becomes null."""
    for old, new in (("\r", ""), ("\n", ""), ("\t", tab)):
        text = F.replace(text, F.lit(old), F.lit(new))
    return empty_to_null(text)


def replace_delimiters(text: Column | str) -> Column:
    """Replace each comma and tab in ``text`` with a space."""
    return F.replace(F.replace(text, F.lit(","), F.lit(" ")), F.lit("\t"), F.lit(" "))


def terms(text: Column | str) -> Column:
    """Extract search terms from ``text``, preserving order and duplicates. Returns null for null text."""
    # Under the default collation, lower uses the JVM locale, and a Turkish locale maps I to a dotless i.
    lowercased = F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY")
    return F.regexp_extract_all(lowercased, F.lit(_TERM_PATTERN), 0)


def distinct_terms(text: Column | str) -> Column:
    return F.array_distinct(terms(text))


def tokens(text: Column | str) -> Column:
    """Extract word-vector tokens from ``text``, preserving order and duplicates. Null text yields an empty array.

    Stripping accents in every script requires Unicode normalisation, which Spark SQL lacks, so this
    runs as an Arrow UDF.
    """
    return F.arrow_udf(tokenise, "array<string>")(text)


def tokenise(texts: pa.Array) -> pa.Array:
    """Lowercase, strip accents, and keep tokens of 2 to 15 letters that do not start with an underscore."""
    raw_tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = raw_tokens.flatten().dictionary_encode()
    token_lists = _tokenise_distinct(encoded.dictionary).take(encoded.indices)
    return pa.ListArray.from_arrays(
        token_lists.offsets.take(raw_tokens.offsets), token_lists.values
    )


def _tokenise_distinct(raw_tokens: pa.Array) -> pa.Array:
    """Tokenise each distinct whitespace-free string. Only the few non-ASCII strings are processed in Python."""
    normalised = _map_non_ascii(
        pc.ascii_lower(raw_tokens),
        lambda token: unicodedata.normalize("NFD", token.lower()),
    )
    normalised = pc.replace_substring_regex(normalised, r"\p{Mn}+", "")
    normalised = _map_non_ascii(normalised, partial(unicodedata.normalize, "NFC"))
    word_lists = pc.ascii_split_whitespace(
        pc.replace_substring_regex(normalised, _TOKEN_SEPARATORS, " ")
    )

    words = word_lists.flatten()
    lengths = pc.utf8_length(words).to_numpy()
    has_leading_underscore = pc.starts_with(words, "_").to_numpy(zero_copy_only=False)
    is_valid = (
        (lengths >= MIN_TOKEN_LENGTH)
        & (lengths <= MAX_TOKEN_LENGTH)
        & ~has_leading_underscore
    )
    valid_prefix_counts = np.concatenate([[0], np.cumsum(is_valid)])
    return pa.ListArray.from_arrays(
        valid_prefix_counts[word_lists.offsets.to_numpy()], words.filter(is_valid)
    )


def _map_non_ascii(texts: pa.Array, transform: Callable[[str], str]) -> pa.Array:
    is_non_ascii = pc.invert(pc.string_is_ascii(texts))
    replacements = [transform(text) for text in texts.filter(is_non_ascii).to_pylist()]
    return pc.replace_with_mask(texts, is_non_ascii, pa.array(replacements, texts.type))
