import pytest

from samples import SCHEMA, documents


@pytest.fixture(scope="session")
def stored(spark, scratch):
    """Writes rows to files and reads them back."""
    count = iter(range(1000))

    def store(rows, schema):
        path = f"{scratch}/rows-{next(count)}"
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(path)
        return spark.read.parquet(path)

    return store


@pytest.fixture(scope="session")
def docs(stored):
    return stored(documents(), SCHEMA)


@pytest.fixture(scope="session")
def no_docs(stored):
    return stored([], SCHEMA)
