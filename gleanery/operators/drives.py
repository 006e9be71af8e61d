"""Document filtering and task planning for the three cloud drive types: tree, flat and paged."""

from abc import ABC, abstractmethod
from functools import cached_property, partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, row_number, upper, when

from gleanery.functions.text import extension
from gleanery.operators.file_text import Readers, with_file_chunks
from gleanery.operators.folders import (
    DRIVE_KEY,
    get_folder_edges,
    join_parent,
    sibling_order,
)
from gleanery.operators.frames import union_all
from gleanery.operators.hierarchy import ROOTED, resolve_roots, resolve_lineage
from gleanery.operators.numbering import add_row_numbers
from gleanery.session import run_concurrently
from gleanery.storage import materialize

FILES_PER_TASK = 10
FILES_PER_PAGE = 1000

# Tree and flat drives identify documents by extension, paged drives by media type. Matching is case-sensitive.
DOCUMENT_EXTENSIONS = (
    "doc",
    "docx",
    "xls",
    "xlsx",
    "ppt",
    "pptx",
    "odt",
    "ods",
    "odp",
    "txt",
    "rtf",
    "pdf",
)
DOCUMENT_MEDIA_TYPES = {
    "doc": "application/msword",
    "docx": "application/vnd.openxmlformats-officedocument.wordprocessingml.document",
    "xls": "application/vnd.ms-excel",
    "xlsx": "application/vnd.openxmlformats-officedocument.spreadsheetml.sheet",
    "ppt": "application/vnd.ms-powerpoint",
    "pptx": "application/vnd.openxmlformats-officedocument.presentationml.presentation",
    "odt": "application/vnd.oasis.opendocument.text",
    "ods": "application/vnd.oasis.opendocument.spreadsheet",
    "odp": "application/vnd.oasis.opendocument.presentation",
    "txt": "text/plain",
    "rtf": "application/rtf",
    "pdf": "application/pdf",
}
# Tree drives store an export of their accounts under this name.
ACCOUNT_EXPORT_NAME = "managed_users"
# Paged listings exclude media types that contain any of these strings.
EXCLUDED_MEDIA_PREFIXES = ("image/", "audio/", "video/", "photo/")
PAGED_ROOT_NAME = "My Drive"

FILE_COLUMNS = ("file_name", "file_path", "file_type", "file_size")
TASK_KEY = ("source_id", "page_no", "task_no")


def has_document_extension(file_name: Column) -> Column:
    return extension(file_name).isin(*DOCUMENT_EXTENSIONS)


def _assign_tasks(files: DataFrame) -> DataFrame:
    return files.selectExpr(
        "* EXCEPT (place)",
        f"place div {FILES_PER_TASK} + 1 AS task_no",
        f"int(place % {FILES_PER_TASK}) + 1 AS slot",
    )


def _count_tasks(files: DataFrame, *group_cols: str) -> DataFrame:
    task_count_expr = f"(count(*) + {FILES_PER_TASK - 1}) div {FILES_PER_TASK} AS tasks"
    return files.groupBy(*group_cols).agg(
        count("*").alias("files"), expr(task_count_expr)
    )


class Drives(ABC):
    """Base class representing all drives of one type in a listing with the ``drive_entries`` schema."""

    drive_type: str
    listing_order = ("list_pos", "entry_id")

    def __init__(self, entries: DataFrame) -> None:
        self.entries = entries

    @classmethod
    def _is_own_file(cls) -> Column:
        return expr(f"drive_type = '{cls.drive_type}' AND NOT is_folder")

    @classmethod
    @abstractmethod
    def is_document(cls) -> Column:
        """Return a row-level predicate that matches documents of this drive type."""

    @classmethod
    def _is_listed(cls) -> Column:
        """Return a predicate that matches files occupying a listing position during task planning."""
        return cls.is_document()

    @abstractmethod
    def describe(self, files: DataFrame) -> DataFrame:
        """Add the ``FILE_COLUMNS`` to eligible entries or to the output of ``tasks``."""

    def admit(self, entries: DataFrame) -> DataFrame:
        """Filter the listing to entries that are eligible for extraction."""
        return entries.filter(self.is_document())

    @property
    def _documents(self) -> DataFrame:
        return self.entries.filter(self.is_document())

    def chunked_documents(self, readers: Readers) -> DataFrame:
        """Return eligible entries with file metadata and ``with_file_chunks`` columns. Raw content is never shuffled."""
        return self.describe(self.admit(with_file_chunks(self._documents, readers)))

    def tasks(self) -> DataFrame:
        """Return eligible entries without content, adding 1-based ``page_no``, ``task_no`` and ``slot`` columns."""
        numbered = add_row_numbers(
            self.admit(self.entries).drop("content"),
            DRIVE_KEY,
            self.listing_order,
            "place",
        )
        return _assign_tasks(numbered.withColumn("page_no", expr("1L")))

    def totals(self) -> DataFrame:
        """Count ``files`` and ``tasks`` for each drive with eligible files. No sort is required."""
        return _count_tasks(self.admit(self.entries), "source_id")


class FlatDrives(Drives):
    """Drives that list all their files at once, each with its path."""

    drive_type = "flat"

    @classmethod
    def is_document(cls) -> Column:
        return cls._is_own_file() & has_document_extension(col("entry_name"))

    def describe(self, files: DataFrame) -> DataFrame:
        with_metadata = files.selectExpr(
            "*",
            "entry_name AS file_name",
            "path_display AS file_path",
            "size_bytes AS file_size",
        )
        return with_metadata.withColumn(
            "file_type", upper(extension(col("entry_name")))
        )


class TreeDrives(Drives):
    """Drives traversed depth-first from their root folders, visiting each folder's files before its subfolders."""

    drive_type = "tree"
    listing_order = ("folder_place", "list_pos", "entry_id")

    @classmethod
    def is_document(cls) -> Column:
        name = col("entry_name")
        return (
            cls._is_own_file()
            & has_document_extension(name)
            & ~name.contains(ACCOUNT_EXPORT_NAME)
        )

    @cached_property
    def reached_folders(self) -> DataFrame:
        """Folders reachable from a root, with their files' ``file_path`` and their traversal order, ``folder_place``."""
        edges = get_folder_edges(
            self.entries.filter(f"drive_type = '{self.drive_type}'")
        )
        folders = resolve_roots(
            edges, DRIVE_KEY, names=col("name"), folder_place=sibling_order()
        )
        return folders.filter(f"chain = '{ROOTED}'").selectExpr(
            "source_id",
            "node",
            "folder_place",
            "concat('/', array_join(names, '/')) AS file_path",
        )

    def admit(self, entries: DataFrame) -> DataFrame:
        return join_parent(
            super().admit(entries),
            self.reached_folders,
            "inner",
            counted=self._documents,
        )

    def describe(self, files: DataFrame) -> DataFrame:
        with_metadata = files.selectExpr(
            "*", "entry_name AS file_name", "size_bytes AS file_size"
        )
        return with_metadata.withColumn("file_type", extension(col("entry_name")))


class PagedDrives(Drives):
    """Drives with a paginated listing of owned files. Documents are selected per page, so tasks never span pages."""

    drive_type = "paged"

    @classmethod
    def _is_listed(cls) -> Column:
        is_excluded = (
            f"coalesce(mime_type, '') RLIKE '{'|'.join(EXCLUDED_MEDIA_PREFIXES)}'"
        )
        return cls._is_own_file() & expr(f"is_owned AND NOT {is_excluded}")

    @classmethod
    def is_document(cls) -> Column:
        has_document_type = col("mime_type").isin(*DOCUMENT_MEDIA_TYPES.values())
        return (
            cls._is_own_file()
            & expr("is_owned AND download_link IS NOT NULL")
            & has_document_type
        )

    @cached_property
    def _admitted_by_page(self) -> DataFrame:
        listed_files = self.entries.filter(self._is_listed()).drop("content")
        numbered = add_row_numbers(
            listed_files, DRIVE_KEY, self.listing_order, "place"
        ).filter(self.is_document())
        return numbered.selectExpr(
            "* EXCEPT (place)", f"place div {FILES_PER_PAGE} + 1 AS page_no"
        )

    @cached_property
    def _folder_paths(self) -> DataFrame:
        source_ids = (
            self.entries.filter(self._is_own_file()).select("source_id").distinct()
        )
        edges = get_folder_edges(self.entries).join(
            materialize(source_ids), "source_id", "semi"
        )
        folders = resolve_lineage(edges, DRIVE_KEY, names=col("name"))
        return materialize(
            folders.selectExpr(
                "source_id", "node", "array_join(names, '/') AS below_root"
            )
        )

    def describe(self, files: DataFrame) -> DataFrame:
        return join_parent(
            files, self._folder_paths, counted=self._documents
        ).selectExpr(
            "* EXCEPT (below_root)",
            "entry_name AS file_name",
            f"concat_ws('/', '{PAGED_ROOT_NAME}', below_root) AS file_path",
            "mime_type AS file_type",
            "coalesce(size_bytes, 0) AS file_size",
        )

    def tasks(self) -> DataFrame:
        page_window = Window.partitionBy("source_id", "page_no").orderBy(
            *self.listing_order
        )
        return _assign_tasks(
            self._admitted_by_page.withColumn(
                "place", row_number().over(page_window) - 1
            )
        )

    def totals(self) -> DataFrame:
        page_totals = _count_tasks(self._admitted_by_page, "source_id", "page_no")
        return page_totals.groupBy("source_id").agg(
            F.sum("files").alias("files"), F.sum("tasks").alias("tasks")
        )


DRIVE_TYPES: dict[str, type[Drives]] = {
    drive_cls.drive_type: drive_cls
    for drive_cls in (TreeDrives, FlatDrives, PagedDrives)
}


def materialize_listing(entries: DataFrame) -> DataFrame:
    """Materialize the input for ``plan_all_tasks`` in a single scan: folders and listed files, without content.

    Planning reads its input repeatedly, but usually only the files or folders of one drive type, so these are stored
    separately. Folders with an unknown drive type may still be parents of paged files and are kept with a null type.
    """
    is_needed = reduce(
        or_,
        (drive_cls._is_listed() for drive_cls in DRIVE_TYPES.values()),
        col("is_folder"),
    )
    known_type = when(col("drive_type").isin(*DRIVE_TYPES), col("drive_type"))
    listing = (
        entries.filter(is_needed).drop("content").withColumn("drive_type", known_type)
    )
    return materialize(listing, split_by=["drive_type", "is_folder"])


def plan_all_tasks(entries: DataFrame) -> DataFrame:
    """Return the eligible files of all drive types with their metadata and assigned task and slot."""

    def plan_tasks(drives: Drives) -> DataFrame:
        return drives.describe(drives.tasks()).select(
            "drive_type", *TASK_KEY, "slot", "entry_id", *FILE_COLUMNS
        )

    return union_all(
        run_concurrently(
            entries.sparkSession,
            [
                partial(plan_tasks, drive_cls(entries))
                for drive_cls in DRIVE_TYPES.values()
            ],
        )
    )


def count_preceding_chunks() -> Column:
    """Return the sum of ``chunk_count`` over the preceding files in the same task."""
    task_window = Window.partitionBy("drive_type", *TASK_KEY).orderBy("slot")
    return F.sum("chunk_count").over(task_window) - col("chunk_count")
