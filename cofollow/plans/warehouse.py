"""The warehouse folder the jobs read, and the folder they write.

Inputs are Parquet tables named ``<root>/<table>.parquet``:

- ``relation_messages``: captured records of the event topic;
- ``activity_lines``, ``rating_lines``, ``level_lines``: daily logs as ``(day, line)``, or as folders
  ``<root>/<table>/<yyyyMMdd>/`` of text files, one line per record;
- ``graph_users``, ``graph_follows``: the stored graph before this run;
- ``list_lines``: exported recommendation files as ``(shard, line)``;
- ``served_lists``: a snapshot of the key-value store.

Outputs (new table versions, quarantined rejects, exported files, stream
progress) go to a fresh folder under the cluster's checkpoint folder unless a
folder is given.

The run date defaults to the day after the newest folder of the activity or level log, the day
the daily and weekly jobs run for; give it explicitly to rerun or backfill. If one of the two logs is
late, the run date stays and the daily job that needs the missing day fails.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cofollow import tables
from cofollow.functions import dates
from cofollow.operators.users import STORED_SCHEMA, USER_COLUMNS, USER_SCHEMA, users_frame
from cofollow.session import configure, new_run_dir
from cofollow.sources import daily_logs

# The daily logs, which may also lie in the root as one folder of text files per day.
LOG_TABLES = {"activity": "activity_lines", "rating": "rating_lines", "level": "level_lines"}

# Shuffled bytes a task reads, unless the session names its own size. Edges are short and compress well, and
# a fan's few edges stand for many paths and candidates, so a few MB fill hundreds while they are counted.
PARTITION_SIZE = ("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4m")

# Hour of the run date at which the weekly lists are published (UTC).
PUBLISH_HOUR = 4


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, out_dir: str | None = None, run_date: str | None = None):
        self.spark = configure(spark)
        if spark.conf.get(PARTITION_SIZE[0], None) is None:
            spark.conf.set(*PARTITION_SIZE)
        self.root = root.rstrip("/")
        self._out_dir = out_dir
        self._run_date = dates.parse_day(run_date) if run_date else None

    def table(self, name: str) -> DataFrame:
        if name in LOG_TABLES.values() and not tables.path_exists(self.spark, f"{self.root}/{name}.parquet"):
            return daily_logs.read_all_days(self.spark, f"{self.root}/{name}")
        return self.spark.read.parquet(f"{self.root}/{name}.parquet")

    def table_glob(self, name: str) -> str:
        """The table's path as a one-item glob, which a file stream source accepts
        whether the table is one file or a folder of files."""
        return f"{self.root}/{{{name}.parquet}}"

    @property
    def out_dir(self) -> str:
        if self._out_dir is None:
            self._out_dir = new_run_dir(self.spark, "run")
        return self._out_dir

    def path(self, name: str) -> str:
        return f"{self.out_dir}/{name}"

    @property
    def run_date(self) -> _dt.date:
        if self._run_date is None:
            logs = self.table("activity_lines").select("day").unionAll(self.table("level_lines").select("day"))
            newest = logs.agg(F.max("day")).first()[0]
            if newest is None:
                raise ValueError("no activity or level folder to derive the run date from; give run_date")
            self._run_date = dates.parse_day(newest) + _dt.timedelta(days=1)
        return self._run_date

    @property
    def day(self) -> str:
        """The day the daily jobs apply: the day before the run date."""
        return dates.previous_day(self.run_date)

    @property
    def since_ms(self) -> int:
        """The week's activity cut-off: the Monday 6 to 12 days before the run date."""
        return dates.active_since_ms(self.run_date)

    @property
    def window_label(self) -> str:
        return dates.day_label(dates.window_start(self.run_date))

    @property
    def publish_at(self) -> _dt.datetime:
        d = self.run_date
        return _dt.datetime(d.year, d.month, d.day, PUBLISH_HOUR, tzinfo=_dt.timezone.utc)

    def users(self) -> DataFrame:
        return self.spark.read.schema(USER_SCHEMA).parquet(f"{self.root}/graph_users.parquet")

    def newest_users(self) -> DataFrame:
        """The newest users version in the output folder, else the stored users, with the days that set their values."""
        return tables.read_latest(self.spark, self.path("users"), base=users_frame(self.users()), schema=STORED_SCHEMA)

    def write_users(self, users: DataFrame) -> DataFrame:
        """Write ``users`` as the newest version; returns them read back, without the days."""
        version = tables.next_version(self.spark, self.path("users"))
        path = tables.write_version(users_frame(users), self.path("users"), version)
        return tables.read_version(self.spark, path, STORED_SCHEMA).select(*USER_COLUMNS)

    def newest_store(self) -> DataFrame:
        """The store's contents after the newest job that wrote them in the output folder, else the snapshot."""
        return tables.read_latest(self.spark, self.path("store"), base=self.table("served_lists"))

    def write_store(self, contents: DataFrame) -> DataFrame:
        """Write the store's contents as the newest version and return them read back."""
        version = tables.next_version(self.spark, self.path("store"))
        return tables.read_version(self.spark, tables.write_version(contents, self.path("store"), version))

    def follows(self) -> DataFrame:
        return self.table("graph_follows").select("follower_uid", "followee_uid")
