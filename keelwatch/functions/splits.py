"""Train/test splits and folds that do not depend on partitioning or on task retries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42
TRAIN_PERCENT = 80


def md5_bucket(key: Column | str, num_buckets: int) -> Column:
    """Return the first eight hex digits of the key's MD5 hash, modulo ``num_buckets``."""
    hash_prefix = F.substring(F.md5(key), 1, 8)
    return (F.conv(hash_prefix, 16, 10).cast("bigint") % num_buckets).cast("int")


def company_year_bucket() -> Column:
    """Hash ticker and year into a bucket from 0 to 99 that is reproducible in any engine."""
    return md5_bucket(F.concat_ws("|", "ticker", F.col("year").cast("string")), 100)


def stable_split(train_percent: int = TRAIN_PERCENT) -> Column:
    """Return true for training rows. All versions of a company-year fall in the same split."""
    return company_year_bucket() < train_percent


def random_split(
    *key_cols: str, seed: int = SEED, train_percent: int = TRAIN_PERCENT
) -> Column:
    """Return true for training rows, selected by hashing the seed and the key columns.

    ``rand`` and ``randomSplit`` depend on row position within a partition, so a task retry could
    put a row in both splits or in neither.
    """
    return F.pmod(F.xxhash64(F.lit(seed), *key_cols), F.lit(100)) < train_percent
