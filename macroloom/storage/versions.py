"""Table metadata: the layout, the data directories in each version, and the version log."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace

from macroloom.storage.files import Folder


@dataclass(frozen=True)
class Layout:
    """The constraints and physical layout of a table.

    key:          primary key columns
    required:     non-nullable columns; if set, each write is validated before publishing
    partition_by: a non-null, low-cardinality string column, with one directory per value
    shard_by:     a high-cardinality key column, hashed into a fixed number of shard directories
    sort_by:      the sort order within a shard, which enables data skipping via Parquet statistics
    newest_by:    columns that determine the latest row per key, with write order as the tiebreaker
    """

    key: Sequence[str] = ()
    required: Sequence[str] = ()
    partition_by: str | None = None
    shard_by: str | None = None
    sort_by: Sequence[str] = ()
    newest_by: Sequence[str] = ()

    @property
    def folders(self) -> list[str]:
        """The partition columns used when writing a load."""
        return [self.partition_by, "shard"] if self.partition_by else ["shard"]


@dataclass(frozen=True)
class Version:
    """A table snapshot. A load is the directory of one write; load names sort in version order.

    base:     loads whose rows are current unless superseded by a patch with the same key
    patches:  loads of upserted rows
    replaced: maps each overwritten partition to the earliest load that is still valid for it
    batch_id: the last streaming micro-batch committed to the table
    """

    number: int = 0
    layout: Layout = field(default_factory=Layout)
    schema: dict = field(default_factory=dict)
    shards: int = 1
    base: list[str] = field(default_factory=list)
    patches: list[str] = field(default_factory=list)
    replaced: dict[str, str] = field(default_factory=dict)
    batch_id: int = -1


class VersionLog:
    """A table's commit log, stored as one numbered JSON file per version."""

    def __init__(self, folder: Folder) -> None:
        self._folder = folder
        self._seen = Version()

    def newest(self) -> Version:
        """Return the latest published version, or version 0 if there is none."""
        number = self._seen.number or max(map(int, self._folder.names()), default=0)
        while self._folder.has(_file_name(number + 1)):
            number += 1
        if number != self._seen.number:
            fields = json.loads(self._folder.read_text(_file_name(number)))
            self._seen = Version(**fields | {"layout": Layout(**fields["layout"])})
        return self._seen

    def publish(self, pending: Version) -> None:
        """Commit ``pending`` as version ``pending.number + 1``. Raise if that version exists."""
        version = replace(pending, number=pending.number + 1)
        self._folder.add_text(_file_name(version.number), json.dumps(asdict(version)))
        self._seen = version


def _file_name(number: int) -> str:
    return f"{number:010d}"
