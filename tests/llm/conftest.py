import pytest

from holdfast.llm.tasks import TASK_WORDS_SETTING


@pytest.fixture
def little_memory(configure):
    """Lower the per-task word limit so small inputs are split into many blocks, buckets, shards and tiles."""
    configure({TASK_WORDS_SETTING: 8000})
