"""Hashed term counts (Weinberger et al., "Feature Hashing for Large Scale Multitask Learning", ICML 2009).

Vectors are sparse, stored as ascending `buckets` and their `weights`. They are computed per row, without a shuffle.
"""

from hashlib import md5

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrow_udf,
    coalesce,
    concat,
    flatten,
    get,
    lit,
    size,
    struct,
    transform,
)

from reelspark.functions.binding import let
from reelspark.functions.text import terms

# Dimensionality of the knowledge base's vectors.
VECTOR_WIDTH = 1536


def term_bucket(term: str) -> int:
    """Return the first eight hex digits of the term's MD5 modulo `VECTOR_WIDTH`, a hash other systems can reproduce."""
    return (
        int.from_bytes(md5(term.encode(), usedforsecurity=False).digest()[:4])
        % VECTOR_WIDTH
    )


def count_terms(texts: pa.Array) -> pa.Array:
    """Compute sparse vectors for a batch of term lists. Each distinct term is hashed once per batch."""
    encoded_terms = texts.flatten().dictionary_encode()
    term_buckets = np.fromiter(
        map(term_bucket, encoded_terms.dictionary.to_numpy(zero_copy_only=False)),
        np.int64,
    )
    rows = np.repeat(
        np.arange(len(texts)), texts.value_lengths().fill_null(0).to_numpy()
    )
    keys, counts = np.unique(
        rows * VECTOR_WIDTH + term_buckets[encoded_terms.indices.to_numpy()],
        return_counts=True,
    )
    rows, buckets = np.divmod(keys, VECTOR_WIDTH)
    weights = counts / np.sqrt(np.bincount(rows, counts**2))[rows]
    offsets = pa.array(np.searchsorted(rows, np.arange(len(texts) + 1)), pa.int32())
    fields = [
        pa.ListArray.from_arrays(offsets, vals, mask=texts.is_null())
        for vals in (np.int32(buckets), weights)
    ]
    return pa.StructArray.from_arrays(fields, ["buckets", "weights"])


def term_vector(text: Column | str) -> Column:
    """Return the text's L2-normalized term counts per bucket as a `(buckets, weights)` struct."""
    return arrow_udf(count_terms, "buckets array<int>, weights array<double>")(
        terms(text)
    )


def to_dense(buckets: Column, weights: Column) -> Column:
    """Convert a sparse vector to a dense array of `VECTOR_WIDTH` floats."""
    # Spark does not allow Python UDFs inside array lambdas, so evaluate the vector outside of them first.
    vector = struct(buckets.alias("buckets"), weights.alias("weights"))
    return let(
        vector, lambda bound: _expand_sparse_vector(bound["buckets"], bound["weights"])
    )


def _expand_sparse_vector(buckets: Column, weights: Column) -> Column:
    def zeros_before(bucket: Column, i: Column) -> Column:
        previous_bucket = coalesce(get(buckets, i - 1), lit(-1))
        return array_repeat(lit(0).cast("float"), bucket - previous_bucket - 1)

    segments = transform(
        buckets,
        lambda bucket, i: concat(
            zeros_before(bucket, i), array(get(weights, i).cast("float"))
        ),
    )
    return concat(flatten(segments), zeros_before(lit(VECTOR_WIDTH), size(buckets)))
