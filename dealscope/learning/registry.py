"""Versioned model registry that stores each version's training run metadata and decision threshold."""

from __future__ import annotations

from dataclasses import dataclass

from dealscope.learning.ensemble import Ensemble
from dealscope.sources.store import Commit, Document, NotPublished, Store

WIN_MODEL = "win_model"
LEAK_FREE_MODEL = "leak_free_model"


@dataclass(frozen=True)
class ModelVersion:
    """A registered model version. ``run`` holds the training parameters, row counts and metrics."""

    number: int
    ensemble: Ensemble
    run: dict

    @property
    def name(self) -> str:
        return f"v{self.number}"


class Registry:
    """Manages the versions of one model in a store. Registered versions are immutable."""

    def __init__(self, store: Store, model: str = WIN_MODEL):
        self._store, self._model = store, model
        self._versions = store.document("models", model)

    def register(
        self, ensemble: Ensemble, run: dict, run_id: str | None = None
    ) -> ModelVersion:
        """Register a new version and return it as read back from the store."""
        return _load_version(
            self._versions.replace({"ensemble": ensemble.to_json(), "run": run}, run_id)
        )

    def trained_in(self, run_id: str | None) -> ModelVersion | None:
        """Return the version registered by ``run_id``, or None if the run did not register one."""
        commit = self._versions.find(run_id)
        return commit and _load_version(commit)

    def is_empty(self) -> bool:
        return not self._versions.exists()

    def newest(self) -> ModelVersion:
        """Return the latest version."""
        if self.is_empty():
            raise NotPublished(
                f"there is no {self._model} in {self._store.root.uri}; train one first"
            )
        return _load_version(self._versions.newest())

    def store_thresholds(
        self,
        version: ModelVersion,
        chosen: float,
        best_f1: float,
        run_id: str | None = None,
    ) -> None:
        """Save a version's scoring threshold and the threshold that maximises F1."""
        self._thresholds(version.number).replace(
            {"chosen_threshold": chosen, "best_f1_threshold": best_f1}, run_id
        )

    def is_tuned(self, version: ModelVersion) -> bool:
        return self._thresholds(version.number).exists()

    def threshold(self, version: ModelVersion) -> float:
        """Return the decision threshold: the minimum probability at which a version predicts a win."""
        if not self.is_tuned(version):
            raise NotPublished(
                f"{self._model} {version.name} has no decision threshold; tune it first"
            )
        return self._thresholds(version.number).read()["chosen_threshold"]

    def runs(self) -> list[dict]:
        """Return the run metadata of every version, newest first, including thresholds for tuned versions."""
        records = []
        for version in map(_load_version, self._versions.commits()):
            thresholds = (
                self._thresholds(version.number).read()
                if self.is_tuned(version)
                else {}
            )
            records.append({"version": version.name, **version.run, **thresholds})
        return records

    def _thresholds(self, version_number: int) -> Document:
        return self._store.document(
            "models", f"{self._model}_thresholds/v{version_number}"
        )


def _load_version(commit: Commit) -> ModelVersion:
    content = commit.content()
    return ModelVersion(
        commit.sequence, Ensemble.from_json(content["ensemble"]), content["run"]
    )
