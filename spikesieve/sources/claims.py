"""Single-writer leases on a folder. Leases expire, so a killed process leaves no permanent lock."""

import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from spikesieve.sources.files import Location, WorkFolder

RENEWAL_SECONDS = 1.0
EXPIRY_SECONDS = 20.0

_HEARTBEAT = "alive"


class ConcurrentLoadError(RuntimeError):
    """Another load is writing to the table. The failed load made no changes and can be retried."""


@contextmanager
def sole_writer(spark: SparkSession, path: str) -> Iterator[None]:
    """Hold a writer lease under ``path``, renewed by heartbeat until the ``with`` block exits.

    Waits for any stale leases to expire before entering the block.

    Raises:
        ConcurrentLoadError: If another writer is actively renewing its lease.
    """
    lease_root = Location(spark, path)
    own_lease = WorkFolder(spark, path, "writer")
    released = threading.Event()

    def renew_lease() -> None:
        while not released.wait(RENEWAL_SECONDS):
            own_lease.write_text(_HEARTBEAT)

    own_lease.write_text(_HEARTBEAT)
    heartbeat_thread = threading.Thread(target=renew_lease, daemon=True)
    heartbeat_thread.start()
    try:
        for heartbeat_file in lease_root.matching(f"*/{_HEARTBEAT}"):
            if not heartbeat_file.startswith(own_lease.name) and _is_renewed(
                lease_root, heartbeat_file
            ):
                raise ConcurrentLoadError(
                    f"another load holds {lease_root.path}/{heartbeat_file}"
                )
        yield
    finally:
        released.set()
        heartbeat_thread.join()
        own_lease.remove()


def _is_renewed(lease_root: Location, heartbeat_file: str) -> bool:
    initial_mtime = latest_mtime = lease_root.modified(heartbeat_file)
    while (
        latest_mtime == initial_mtime and time.time() < initial_mtime + EXPIRY_SECONDS
    ):
        time.sleep(RENEWAL_SECONDS / 10)
        latest_mtime = lease_root.modified(heartbeat_file)
    return latest_mtime > initial_mtime
