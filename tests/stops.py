"""Fault injection helpers that simulate a crash partway through a job."""

import shutil
from pathlib import Path

from footfall.streaming.sinks import Run


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


def fail_on_calls(call_numbers, delegate=lambda *args, **kwargs: None):
    """Return a stub that raises ``SimulatedCrash`` on ``call_numbers`` (1-based) and otherwise calls ``delegate``."""
    calls = []

    def stub(*args, **kwargs):
        calls.append(args)
        if len(calls) in call_numbers:
            raise SimulatedCrash
        return delegate(*args, **kwargs)

    stub.calls = calls
    return stub


def copy_checkpoint_without_last_commit(checkpoint: Path, destination: Path) -> Run:
    """Copy a checkpoint without its last commit, simulating a crash between writing a batch and committing it."""
    batch_id = str(
        max(int(file.name) for file in (checkpoint / "commits").glob("[0-9]*"))
    )
    excluded = {batch_id, f"{batch_id}.crc", f".{batch_id}.crc", f".{batch_id}.crc.crc"}
    shutil.copytree(
        checkpoint,
        destination,
        ignore=lambda path, names: excluded if path.endswith("commits") else (),
    )
    return Run(str(destination))
