"""Document identity and materialization of intermediate results."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from staymatch.cluster import ScratchFolder

_WRITE_CONF = {
    # Corpus-sized shuffle files would otherwise fill executor disks until the next garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each Arrow batch sent to Python is held in several copies outside Spark-managed memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

_destination: ContextVar[ScratchFolder | None] = ContextVar("destination", default=None)


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage, which survives executor loss, and return a scan of the table.

    Uses small Arrow batches and cleans up shuffle files immediately. A table written within a ``Succession`` step
    is kept until that step ends; any other is kept until the process exits.
    """
    conf = rows.sparkSession.conf
    original_conf = {name: conf.get(name) for name in _WRITE_CONF}
    try:
        for name, value in _WRITE_CONF.items():
            conf.set(name, value)
        return (_destination.get() or ScratchFolder(rows.sparkSession)).store(rows)
    finally:
        for name, value in original_conf.items():
            conf.set(name, value)


@contextmanager
def _use_destination(folder: ScratchFolder) -> Iterator[None]:
    token = _destination.set(folder)
    try:
        yield
    finally:
        _destination.reset(token)


class Succession:
    """A chain of transformations that keeps only the latest result, ``rows``, materialized.

    Storage use therefore does not grow with the number of steps. The initial table is never deleted.
    """

    def __init__(self, rows: DataFrame):
        self.rows, self._folder = rows, None

    def then(self, transform: Callable[[DataFrame], DataFrame]) -> "Succession":
        """Replace ``rows`` with the materialized ``transform(rows)`` and release the step's intermediate tables."""
        spark = self.rows.sparkSession
        output_folder = ScratchFolder(spark, _destination.get())
        with ScratchFolder(spark) as temp_folder, _use_destination(temp_folder):
            result = transform(self.rows)
            with _use_destination(output_folder):
                self.rows = stored(result)
        if self._folder is not None:
            self._folder.release()
        self._folder = output_folder
        return self


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a bigint and ``text`` with nulls replaced by empty strings."""
    return docs.selectExpr("bigint(doc_id) AS doc_id", "coalesce(text, '') AS text")


class Corpus:
    """Documents keyed by ``doc_id``, for operators that compare documents with each other.

    Rows with the same id and text are deduplicated into one document with one result. A row whose id is null or
    shared with a different text has no valid key: it is excluded from comparisons, is reported as unmatched, and
    passes every filter. If an initial check finds all ids unique and non-null, no text is shuffled.

    ``rows`` holds one full row per document. ``comparable`` holds the id and text of documents with a valid key,
    and ``strays`` holds those of the rest.
    """

    def __init__(self, docs: DataFrame):
        if (
            docs.groupBy("doc_id")
            .count()
            .where("count > 1 OR doc_id IS NULL")
            .isEmpty()
        ):
            self.rows = docs
            self.comparable = select_id_and_text(docs)
            self.strays = select_id_and_text(docs).limit(0)
        else:
            self.rows = docs.dropDuplicates(["doc_id", "text"])
            texts = stored(select_id_and_text(self.rows))
            unique_ids = stored(
                texts.groupBy("doc_id").count().where("count = 1").select("doc_id")
            )
            self.comparable, self.strays = (
                texts.join(unique_ids, "doc_id", how)
                for how in ("left_semi", "left_anti")
            )

    @property
    def texts(self) -> DataFrame:
        """The id and text of every document."""
        return self.comparable.unionByName(self.strays)

    def without(self, docs_to_drop: DataFrame) -> DataFrame:
        """Return the full rows of documents whose ``doc_id`` is not in ``docs_to_drop``."""
        ids = stored(docs_to_drop.select("doc_id")).alias("dropped")
        return self.rows.alias("docs").join(
            ids, col("docs.doc_id") == col("dropped.doc_id"), "left_anti"
        )
