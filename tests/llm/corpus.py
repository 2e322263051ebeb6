"""Builders for small test corpora. All texts in these tests are synthetic."""

import random

from pyspark.sql import functions as F

from tests.builders import make_df

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "doc doc_key text_key words spans windows fingerprint first members stays size id row payload "
    "digest content_digest prediction segment vector a.b"
).split()


def documents(spark, texts):
    """Build a documents DataFrame from (id, text) pairs or plain texts numbered from 0."""
    rows = [
        text if isinstance(text, tuple) else (n, text) for n, text in enumerate(texts)
    ]
    return make_df(spark, "doc_id bigint, text string", rows)


def with_conflicting_columns(df):
    """Add a literal column for each name in `CONFLICTING_COLUMNS`, with the name as its value."""
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def words(count, seed):
    """Generate deterministic random words that are effectively unique to `seed`."""
    rng = random.Random(seed)
    return [f"w{rng.getrandbits(40):x}" for _ in range(count)]


def generate_text(count, seed):
    """Return the output of `words` joined with spaces."""
    return " ".join(words(count, seed))
