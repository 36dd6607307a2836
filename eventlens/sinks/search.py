"""Index rows as documents in a search index (for example Elasticsearch), in bulk.

Delivery: at least once, and documents carry no id, so a retried task or a
replayed batch indexes its documents again. The client comes from a factory
called once per task; it must offer ``bulk(index, documents)``.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame

BULK_SIZE = 500


def index_documents(docs: DataFrame, index: str, client_factory: Callable[[], Any],
                    bulk_size: int = BULK_SIZE) -> None:
    """Send every row as one document (its columns as string fields) to ``index``."""
    columns = docs.columns

    def write_partition(rows):
        client = client_factory()
        batch = []
        for row in rows:
            batch.append({c: None if row[c] is None else str(row[c]) for c in columns})
            if len(batch) >= bulk_size:
                client.bulk(index, batch)
                batch = []
        if batch:
            client.bulk(index, batch)
        close = getattr(client, "close", None)
        if close:
            close()

    docs.foreachPartition(write_partition)


class ElasticsearchBulkClient:
    """A client factory for an Elasticsearch cluster at ``hosts`` (needs ``elasticsearch``).

    The returned client offers ``bulk(index, documents)``, indexing documents
    without ids.
    """

    def __init__(self, hosts: list[str]):
        self.hosts = hosts

    def __call__(self):
        try:
            from elasticsearch import Elasticsearch, helpers
        except ImportError as exc:
            raise ImportError("indexing into Elasticsearch needs the 'elasticsearch' package") \
                from exc
        es = Elasticsearch(self.hosts)

        class Bulk:
            def bulk(self, index, documents):
                helpers.bulk(es, ({"_index": index, "_source": d} for d in documents))

            def close(self):
                es.close()

        return Bulk()
