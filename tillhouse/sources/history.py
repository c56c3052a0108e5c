"""Commit log for a versioned table, stored as one JSON record per version."""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from tillhouse.functions.times import as_utc
from tillhouse.operators.columns import find_missing_fields
from tillhouse.sources.storage import Folder

COMPACT = "COMPACT"
MAX_UNBUCKETED_ROWS = 1_000_000
MIN_BUCKETS = 8

_HISTORY_REPORT_SCHEMA = (
    "version int, commit_time timestamp, operation string, "
    "inserted_rows bigint, updated_rows bigint, deleted_rows bigint, table_rows bigint"
)


def compute_bucket_count(row_count: int) -> int:
    """Return 0 for a small table, otherwise a bucket count that doubles each time the row count quadruples.

    The count grows slowly because every version adds a file to each bucket.
    """
    if row_count <= MAX_UNBUCKETED_ROWS:
        return 0
    return MIN_BUCKETS << ((row_count // MAX_UNBUCKETED_ROWS).bit_length() - 1) // 2


@dataclass(frozen=True)
class CommitOptions:
    """Options for committing a statement. Defaults to the next version number and the current time.

    A statement with a streaming ``batch_id`` is skipped if that batch has already been committed to the table.
    """

    version: int | None = None
    time: datetime | None = None
    batch_id: int | None = None


DEFAULT_COMMIT_OPTIONS = CommitOptions()


@dataclass(frozen=True)
class Version:
    """The commit record of one version or, if ``version`` is None, the definition of a table with no commits.

    Renamed columns keep their physical name in ``stored_schema``. Reads start at ``base_version``: the first version
    or the latest compaction. From that version on, all files are hash-bucketed by ``keys`` into ``buckets`` buckets.
    """

    version: int | None = None
    commit_time: str | None = None
    operation: str | None = None
    stored_schema: str = StructType().json()
    names: list[str] = field(default_factory=list)
    required: list[str] = field(default_factory=list)
    properties: dict[str, str] = field(default_factory=dict)
    keys: list[str] = field(default_factory=list)
    buckets: int = 0
    inserted_rows: int = 0
    updated_rows: int = 0
    deleted_rows: int = 0
    table_rows: int = 0
    base_version: int | None = None
    removed_since_base: int = 0
    last_batch_id: int = -1

    @property
    def stored_fields(self) -> list[StructField]:
        """The fields with their physical names, as stored in the data files."""
        return StructType.fromJson(json.loads(self.stored_schema)).fields

    @property
    def schema(self) -> StructType:
        """The schema with this version's logical column names."""
        pairs = zip(self.names, self.stored_fields)
        return StructType(
            [
                StructField(name, stored.dataType, metadata=stored.metadata)
                for name, stored in pairs
            ]
        )

    def widened(self, incoming_schema: StructType) -> "Version":
        """Return a copy extended with any new columns in ``incoming_schema``."""
        fields = self.stored_fields
        names = list(self.names)
        used_names = {stored.name.lower() for stored in fields}
        for new_field in find_missing_fields(self.schema, incoming_schema.toNullable()):
            stored_name = (
                f"{new_field.name}__{len(fields)}"
                if new_field.name.lower() in used_names
                else new_field.name
            )
            fields.append(
                StructField(
                    stored_name, new_field.dataType, metadata=new_field.metadata
                )
            )
            names.append(new_field.name)
        return replace(self, stored_schema=StructType(fields).json(), names=names)

    def annotated(
        self, comments: Mapping[str, str], properties: Mapping[str, str]
    ) -> "Version":
        """Return a copy with the given column comments set and table properties merged in."""
        fields = self.stored_fields
        for name, comment in comments.items():
            fields[self.names.index(name)].metadata["comment"] = comment
        return replace(
            self,
            stored_schema=StructType(fields).json(),
            properties={**self.properties, **properties},
        )

    def keyed(self, keys: Sequence[str], row_count: int) -> "Version":
        """Return the table definition for an upsert of ``row_count`` rows on ``keys``.

        A new table is bucketed immediately; an existing table is bucketed on compaction.
        """
        if self.version is None:
            return replace(
                self, keys=list(keys), buckets=compute_bucket_count(row_count)
            )
        return self if self.buckets else replace(self, keys=list(keys))

    def renamed(self, renames: Mapping[str, str]) -> "Version":
        """Return a copy with the given columns renamed."""
        names, required, keys = (
            [renames.get(c, c) for c in cols]
            for cols in (self.names, self.required, self.keys)
        )
        if not set(renames) <= set(self.names) or len(
            {name.lower() for name in names}
        ) < len(names):
            raise ValueError(
                f"Cannot rename {dict(renames)} among the columns {', '.join(self.names)}"
            )
        return replace(self, names=names, required=required, keys=keys)

    def successor(self, operation: str, options: CommitOptions) -> "Version":
        """Return the next version, without updating its change counts.

        Version numbers must increase, and commit times must not decrease.
        """
        is_first = self.version is None
        min_version = 0 if is_first else self.version + 1
        min_time = as_utc(
            datetime.min if is_first else datetime.fromisoformat(self.commit_time)
        )
        version = min_version if options.version is None else options.version
        time = (
            as_utc(options.time) if options.time else max(datetime.now(UTC), min_time)
        )
        if not is_first and (version < min_version or time < min_time):
            raise ValueError(
                f"Version {version} at {time} does not follow version {self.version} at {min_time}"
            )
        is_new_base = is_first or operation == COMPACT
        return replace(
            self,
            version=version,
            commit_time=time.isoformat(),
            operation=operation,
            base_version=version if is_new_base else self.base_version,
            removed_since_base=0 if is_new_base else self.removed_since_base,
            last_batch_id=(
                self.last_batch_id if options.batch_id is None else options.batch_id
            ),
        )

    def with_counts(self, inserted: int, updated: int, deleted: int) -> "Version":
        """Return a copy of a new ``successor`` with its change counts set and its running totals updated."""
        return replace(
            self,
            inserted_rows=inserted,
            updated_rows=updated,
            deleted_rows=deleted,
            table_rows=self.table_rows + inserted - deleted,
            removed_since_base=self.removed_since_base + updated + deleted,
        )


class CommitLog(Sequence[Version]):
    """The commit records in a folder, oldest first. A version is committed by writing its record.

    Record files are numbered consecutively, so an exponential search finds the latest without listing the folder.
    """

    def __init__(self, folder: Folder):
        self._folder = folder.create()
        self._known = 0

    def __len__(self) -> int:
        length, step = self._known, 1
        while step:
            if self._folder.has(f"{length + step - 1}.json"):
                length, step = length + step, 2 * step
            else:
                step //= 2
        self._known = length
        return length

    def __getitem__(self, index: int) -> Version:
        length = self._known if 0 <= index < self._known else len(self)
        return Version(
            **json.loads(self._folder.read_text(f"{range(length)[index]}.json"))
        )

    def latest(self, version: int | None = None) -> Version | None:
        """Return the latest record, at or before ``version`` if given, or None if there is none."""
        stop = (
            len(self)
            if version is None
            else bisect_right(self, version, key=lambda record: record.version)
        )
        return self[stop - 1] if stop else None

    def span(
        self, start: datetime | None, end: datetime | None
    ) -> tuple[int, int] | None:
        """Return the first and last versions committed within the optional, inclusive bounds ``start`` and ``end``."""

        def get_commit_time(record: Version) -> datetime:
            return datetime.fromisoformat(record.commit_time)

        first = bisect_left(self, as_utc(start), key=get_commit_time) if start else 0
        stop = (
            bisect_right(self, as_utc(end), key=get_commit_time) if end else len(self)
        )
        return (self[first].version, self[stop - 1].version) if first < stop else None

    def add(self, record: Version) -> None:
        """Commit a new version. Fails if a concurrent writer has committed since the last read."""
        self._folder.write_new_text(f"{self._known}.json", json.dumps(asdict(record)))
        self._known += 1

    def read(self) -> DataFrame:
        """Read all commit records as a DataFrame."""
        return self._folder.spark.read.json(self._folder.path, _HISTORY_REPORT_SCHEMA)

    def stream(self) -> DataFrame:
        """Stream the commit records, emitting each version once it is committed."""
        return self._folder.stream("json", _HISTORY_REPORT_SCHEMA)
