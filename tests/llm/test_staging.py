import re
from pathlib import Path

from loanlens.llm import staging
from loanlens.llm.staging import store
from tests.building import values

BLOCK_BYTES = 120 << 10


def test_store_releases_freed_native_memory_to_os(spark):
    platform = spark._jvm.org.apache.spark.unsafe.Platform
    allocate = platform.allocateMemory
    fill = platform.setMemory
    free = platform.freeMemory
    status_path = Path(spark._jvm.java.io.File("/proc/self/status").getCanonicalPath())

    def get_rss_bytes():
        return int(re.search(r"RssAnon:\s+(\d+)", status_path.read_text())[1]) << 10

    store(spark.range(1), "warm")
    blocks = [allocate(BLOCK_BYTES) for _ in range(4096)]
    for block in blocks:
        fill(block, 1, BLOCK_BYTES)
    # Keep a few blocks allocated among the freed ones so the allocator does not trim the heap on its own.
    retained_blocks = set(blocks[::-32])
    for block in set(blocks) - retained_blocks:
        free(block)
    rss_before = get_rss_bytes()
    store(spark.range(1), "step")
    released_bytes = rss_before - get_rss_bytes()
    for block in retained_blocks:
        free(block)
    assert released_bytes > len(blocks) * BLOCK_BYTES / 2


def test_store_succeeds_when_jvm_does_not_support_native_heap_trim(spark, monkeypatch):
    monkeypatch.setattr(staging, "_TRIM_COMMAND", "unknownCommand")
    assert values(store(spark.range(1).selectExpr("id", "'a' AS name"), "step")) == [
        (0, "a")
    ]
