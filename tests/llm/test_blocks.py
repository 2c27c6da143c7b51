from quotemill.llm.blocks import cache_on_workers, map_blocks
from tests.support import collect_sorted_rows


def test_worker_cache_persists_across_tasks(spark):
    num_tasks = 5 * spark.sparkContext.defaultParallelism
    get_block_sizes = cache_on_workers(spark, [])

    def count_blocks(block):
        get_block_sizes().append(len(block))
        return [[len(get_block_sizes())]]

    one_row_per_partition = spark.range(num_tasks, numPartitions=num_tasks).selectExpr(
        "string(id) AS text"
    )
    counts = collect_sorted_rows(
        map_blocks(one_row_per_partition, "text", "blocks long", count_blocks)
    )
    assert len(counts) == num_tasks and min(counts) == (1,) < max(counts)
