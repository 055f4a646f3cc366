"""Test that packed blocks contain each element exactly once and that the block count scales linearly."""

import numpy as np

from quayside.llm.packed_blocks import BucketPacker, coalesce_chunks

CHUNK = 1000


def test_block_count_scales_linearly_with_input_size(spark, monkeypatch):
    monkeypatch.setattr("quayside.llm.packed_blocks._MAX_BLOCKS_PER_CHUNK", 8)

    def read_chunks(batches):
        key_arrays = (batch["key"].to_numpy() for batch in batches)
        return coalesce_chunks(
            (
                (keys[i : i + CHUNK],)
                for keys in key_arrays
                for i in range(0, len(keys), CHUNK)
            ),
            CHUNK,
        )

    for num_chunks in (8, 64, 512):
        keys_df = spark.range(num_chunks * CHUNK, numPartitions=4).selectExpr(
            f"xxhash64(id % {num_chunks * CHUNK // 2}) AS key"
        )
        packer = BucketPacker({"keys": np.int64}, lambda keys: keys, num_chunks, CHUNK)

        blocks = packer.blocks(keys_df, read_chunks).toArrow().sort_by("bucket")

        buckets = [keys for (keys,) in packer.whole_buckets(blocks.to_batches())]
        assert len(blocks) <= 2 * 8 * num_chunks and max(map(len, buckets)) < 2 * CHUNK
        assert all(
            set(np.unique(keys, return_counts=True)[1]) == {2} for keys in buckets
        )
        assert np.array_equal(
            np.sort(np.concatenate(buckets)),
            np.sort(keys_df.toArrow()["key"].to_numpy()),
        )
