import pytest

from earshot.llm.files import new_file


def test_failed_write_cleans_up_and_preserves_existing_file(tmp_path):
    target = tmp_path / "shard"
    with new_file(str(target)) as sink:
        sink.write(b"whole")
    with pytest.raises(RuntimeError), new_file(str(target)) as sink:
        sink.write(b"part")
        raise RuntimeError("The task fails.")
    assert list(tmp_path.iterdir()) == [target] and target.read_bytes() == b"whole"


def test_concurrent_writes_produce_one_complete_file(tmp_path):
    target = tmp_path / "shard"
    with new_file(str(target)) as first_sink, new_file(str(target)) as second_sink:
        for sink in first_sink, second_sink:
            sink.write(b"whole")
        assert not target.exists()
    assert list(tmp_path.iterdir()) == [target] and target.read_bytes() == b"whole"
