"""Settings for the ingestion jobs."""

from __future__ import annotations

import json
import os
from dataclasses import MISSING, dataclass, fields
from pathlib import Path


class SettingsError(ValueError):
    """Raised when a setting is missing, unknown or invalid."""


@dataclass(frozen=True)
class IngestSettings:
    """Input and table locations for ingestion. Folders may be on any shared file system.

    Attributes:
        inventory_folder: Drop folder for the inventory CSV files.
        reservations_folder: Drop folder for the reservation JSON files.
        store_folder: Output folder for the tables; created if missing.
        history_folder: Data folder with the historical tables that a new store builds on.
        manifest: For backfills, a Parquet table that maps each drop folder entry to its original
            ``file_id``, ``file_name`` and ``polled_at``. See
            :data:`nightaudit.schemas.DELIVERY_MANIFEST`.
        column_separator: Field delimiter for inventory files.
        row_separator: Line delimiter for inventory files. A preceding carriage return is stripped.
    """

    inventory_folder: str
    reservations_folder: str
    store_folder: str
    history_folder: str | None = None
    manifest: str | None = None
    column_separator: str = ","
    row_separator: str = "\n"

    def __post_init__(self) -> None:
        for field in fields(self):
            value = getattr(self, field.name)
            if value is None and field.default is None:
                continue
            if not isinstance(value, str) or not value:
                raise SettingsError(
                    f"{field.name} must be non-empty text, not {value!r}"
                )
        if '"' in self.column_separator + self.row_separator:
            raise SettingsError("a separator cannot contain a double quote")
        if self.row_separator in self.column_separator:
            raise SettingsError("column_separator cannot contain row_separator")
        folders = (self.inventory_folder, self.reservations_folder, self.store_folder)
        if len({folder.rstrip("/") for folder in folders}) < len(folders):
            raise SettingsError(
                "the two drop folders and the store must be different folders"
            )

    @classmethod
    def from_file(cls, path: str | os.PathLike) -> IngestSettings:
        """Load settings from a local JSON file whose keys are the attribute names."""
        try:
            config = json.loads(Path(path).read_text(encoding="utf-8"))
        except (OSError, ValueError) as exc:
            raise SettingsError(f"cannot read settings from {path}: {exc}") from exc
        if not isinstance(config, dict):
            raise SettingsError(f"{path} must hold a JSON object")
        required = {field.name for field in fields(cls) if field.default is MISSING}
        if missing := required - config.keys():
            raise SettingsError(f"missing settings: {', '.join(sorted(missing))}")
        if unknown := config.keys() - {field.name for field in fields(cls)}:
            raise SettingsError(f"unknown settings: {', '.join(sorted(unknown))}")
        return cls(**config)
