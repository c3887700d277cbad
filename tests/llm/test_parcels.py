from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import prose
from touchline.llm import parcels

RECORD_DTYPE = np.dtype([("number", "<i8"), ("size", "<i4")])


@pytest.fixture(scope="module")
def strings() -> pa.Array:
    rng = random.Random(17)
    return pa.array([prose(rng, rng.randint(0, 40)).encode() for _ in range(4000)])


@pytest.fixture(scope="module")
def dictionary(spark, strings) -> bytes:
    return parcels.train_dictionary(
        spark.createDataFrame(pa.table({"text": strings[1000:]}))
    )


@pytest.mark.parametrize(
    ("count", "bucket_count"), [(0, 1), (1, 1), (1000, 7), (1000, 100_000)]
)
def test_pack_and_unpack_round_trip(strings, dictionary, count, bucket_count):
    texts = strings[:count].to_pylist()
    buckets = np.random.default_rng(18).integers(0, bucket_count, count)
    records = np.array(list(enumerate(map(len, texts))), RECORD_DTYPE)
    packed = parcels.pack_by_bucket(buckets, records, strings[:count], dictionary)
    order = np.argsort(buckets, kind="stable")
    assert packed["bucket"].to_pylist() == sorted(set(buckets))
    assert (
        parcels.unpack_records(packed["records"], RECORD_DTYPE).tolist()
        == records[order].tolist()
    )
    assert b"".join(
        parcels.decompress_payloads(packed["strings"], dictionary)
    ) == b"".join(texts[index] for index in order)


def test_dictionary_improves_compression_of_single_unseen_strings(strings, dictionary):
    def get_compressed_size(compression_dict: bytes) -> int:
        return parcels.pack_by_bucket(
            np.arange(1000),
            np.zeros(1000, RECORD_DTYPE),
            strings[:1000],
            compression_dict,
        )["strings"].nbytes

    assert get_compressed_size(dictionary) < 0.8 * get_compressed_size(b"")
