"""Lossless compression for binary values with few distinct bytes, such as sketches.

Spark's shuffle codec only exploits repeated byte sequences, which are rare in such values.
"""

import zlib

from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf


def huffman_compress(column: str) -> Column:
    """Compress each binary value independently with Huffman coding."""

    def deflate(raw: bytes) -> bytes:
        compressor = zlib.compressobj(
            wbits=-9, memLevel=6, strategy=zlib.Z_HUFFMAN_ONLY
        )
        return compressor.compress(raw) + compressor.flush()

    return pandas_udf(lambda values: values.map(deflate, na_action="ignore"), "binary")(
        column
    )


def huffman_decompress(column: str) -> Column:
    """Decompress values produced by :func:`huffman_compress`."""

    def inflate(compressed: bytes) -> bytes:
        return zlib.decompress(compressed, wbits=-9)

    return pandas_udf(lambda values: values.map(inflate, na_action="ignore"), "binary")(
        column
    )
