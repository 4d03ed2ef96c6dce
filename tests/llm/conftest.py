import io
import pickle

import pytest
from pyspark import Broadcast
from pyspark.serializers import CloudPickleSerializer
from tokenizers import Tokenizer

from holdfast.llm.queries import MERGES_FILE, standard_tokenizer
from holdfast.llm.token_counts import BatchBpeTokenizer
from holdfast.llm.vocabularies import vocabulary_path


class ExecutorUnpickler(pickle.Unpickler):
    def find_class(self, module: str, name: str) -> object:
        assert not module.startswith("holdfast"), f"A task would import {module}.{name}"
        return super().find_class(module, name)


@pytest.fixture(scope="module", autouse=True)
def tasks_do_not_need_the_package_installed():
    """Assert that every task payload can be deserialized on an executor without this package installed."""
    original_dumps = CloudPickleSerializer.dumps

    def dumps_and_validate(serializer: CloudPickleSerializer, task: object) -> bytes:
        payload = original_dumps(serializer, task)
        # Large tasks trigger two calls: one for the task itself, then one for its broadcast handle.
        if not isinstance(task, Broadcast):
            ExecutorUnpickler(io.BytesIO(payload)).load()
        return payload

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(CloudPickleSerializer, "dumps", dumps_and_validate)
        yield


@pytest.fixture(scope="session")
def merger() -> BatchBpeTokenizer:
    return standard_tokenizer()


@pytest.fixture(scope="session")
def library_ids():
    """Return a function that encodes text to reference token IDs using the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(vocabulary_path(MERGES_FILE))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
