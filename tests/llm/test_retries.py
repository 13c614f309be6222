"""Results do not depend on tasks that fail halfway and run again. The failures are made up for the tests."""

from collections import Counter
from itertools import count

import pyarrow.compute as pc
import pytest
from pyspark import TaskContext

import corpus_pipeline
from arpent.llm.token_shards import Shard, write_token_shards
from arpent.llm.vocabularies import Vocabulary
from arpent.scratch import materialize_to_parquet
from tests.llm.corpus import documents, prose_rows, row
from tests.llm.test_token_shards import VOCABULARY


def fail_first_attempt(docs):
    """The same rows in the opposite order, from tasks whose first attempt breaks off."""

    def relay(batches):
        for batch in reversed(list(batches)):
            yield batch[::-1]
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("lost")

    return docs.mapInArrow(relay, docs.schema)


@pytest.mark.parametrize(
    "name", ["simhash_near_dedup", "source_mixing", "best_fit_packing"]
)
def test_a_stage_decides_the_same_when_its_reads_are_repeated(spark, name):
    copies = [row(500 + doc["doc_id"], doc["text"]) for doc in prose_rows()[:10]]
    docs = materialize_to_parquet(documents(spark, prose_rows() + copies))
    stage = dict(corpus_pipeline.STAGES)[name]
    assert Counter(stage(spark, fail_first_attempt(docs), "").collect()) == Counter(
        stage(spark, docs, "").collect()
    )


def test_shards_of_failed_attempts_are_not_published(prose, tmp_path):
    class Unreliable(Vocabulary):
        def tokenizer(self):
            sound, calls = super().tokenizer(), count()

            def encode(texts):
                if next(calls) == 2:
                    raise OSError("lost")
                return sound.encode(pc.utf8_upper(texts))

            return (
                sound
                if TaskContext.get().attemptNumber()
                else sound._replace(encode=encode)
            )

    def published(kind):
        folder = tmp_path / kind.__name__
        index = write_token_shards(
            docs, kind(*VOCABULARY), str(folder), 256, shard_tokens=5000
        )
        files = filter(lambda path: path.is_file(), (folder / "shards").rglob("*"))
        return sorted(index.collect()), {
            str(file.relative_to(folder / "shards")): file.read_bytes()
            for file in files
        }

    docs = materialize_to_parquet(prose)
    index, files = published(Unreliable)
    assert set(files) == {
        f"{piece.shard}.{field}.npy" for piece in index for field in Shard._fields
    }
    assert (index, files) == published(Vocabulary)
