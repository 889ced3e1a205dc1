"""File-based checkpoints of the daily job's ingested messages and pending runs."""

from collections.abc import Iterable
from datetime import datetime

from sensorframe.sources.intake import Intake
from sensorframe.workspace import Folder

_PAGE = "page-"
_INTAKE = "intake.json"
_OPENED = "_OPENED"
_DUE = "due-"
_MADE = "made-"
_REACHED = "reached-"


class RunLedger:
    """A log of numbered checkpoints (pages), each holding an ``intake`` and its pending runs.

    A checkpoint is valid only once committed, and carries over the previous one's pending runs.
    Only the latest committed checkpoint is read, and a failure at any point loses no runs.
    """

    def __init__(self, folder: Folder):
        self._folder = folder
        versions = (int(name.removeprefix(_PAGE)) for name in folder.names(f"{_PAGE}*"))
        committed = (
            n
            for n in sorted(versions, reverse=True)
            if folder.has(f"{_PAGE}{n}/{_OPENED}")
        )
        self._number = next(committed, 0)
        self.intake = (
            Intake.from_json(self._page.read_text(_INTAKE))
            if self._number
            else Intake()
        )

    def due(self) -> list[datetime]:
        """Return the runs that have not fully processed the current intake, oldest first."""
        return sorted(self._runs(_DUE) - self._runs(_MADE))

    def reached(self) -> datetime | None:
        """Return the latest run that may have written output."""
        return max(self._runs(_REACHED), default=None)

    def advance(self, intake: Intake, affected_runs: Iterable[datetime]) -> None:
        """Checkpoint a new intake and mark the runs affected by its new messages as pending."""
        checkpoint = self._folder / f"{_PAGE}{self._number + 1}"
        latest_started = self.reached()
        checkpoint.write_text(_INTAKE, intake.to_json())
        for run in {*self.due(), *affected_runs}:
            checkpoint.mark(_run_marker_name(_DUE, run))
        if latest_started:
            checkpoint.mark(_run_marker_name(_REACHED, latest_started))
        checkpoint.mark(_OPENED)
        self._number, self.intake = self._number + 1, intake

    def begin(self, run: datetime) -> None:
        """Record that a run is about to write."""
        self._page.mark(_run_marker_name(_REACHED, run))

    def finish(self, run: datetime) -> None:
        """Record that a run has processed all messages in the current intake."""
        self._page.mark(_run_marker_name(_MADE, run))

    @property
    def _page(self) -> Folder:
        return self._folder / f"{_PAGE}{self._number}"

    def _runs(self, state_prefix: str) -> set[datetime]:
        marker_names = self._page.names(f"{state_prefix}*")
        return {
            datetime.fromisoformat(name.removeprefix(state_prefix))
            for name in marker_names
        }


def _run_marker_name(state_prefix: str, run: datetime) -> str:
    return state_prefix + run.isoformat().replace(":", "")
