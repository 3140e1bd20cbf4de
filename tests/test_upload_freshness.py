"""Upload reports follow the tables as they are now."""

import os

from bobbin.plans import catalog
from bobbin.sources.tables import read_table


def test_a_changed_feed_changes_the_summary(spark, data_root, scratch):
    small, base = os.path.join(data_root, "sf0.001"), os.path.join(scratch, "fresh")
    read_table(spark, small, "catalog_products").write.parquet(base + "/catalog_products.parquet")
    feed = read_table(spark, small, "catalog_feed")
    feed.write.parquet(base + "/catalog_feed.parquet")
    before = sum(r.success_count for r in catalog.upload_summary(spark, base).collect())
    feed.orderBy("feed_file", "row_no").limit(3).write.mode("overwrite").parquet(base + "/catalog_feed.parquet")
    after = sum(r.success_count for r in catalog.upload_summary(spark, base).collect())
    assert after < before
