"""Long-term archiving and reporting for data warehouse audit logs."""

from trailkeep.plans.archive import LAYERS, MART, STAGING, Archive, Outcome
from trailkeep.plans.archived_logs import ArchivedLogs
from trailkeep.plans.models import MODELS, Model
from trailkeep.plans.quality import not_null_checks
from trailkeep.session import build_session
from trailkeep.sources import catalog_source
from trailkeep.sources.capture import Capture

__all__ = [
    "LAYERS",
    "MART",
    "MODELS",
    "STAGING",
    "Archive",
    "ArchivedLogs",
    "Capture",
    "Model",
    "Outcome",
    "build_session",
    "catalog_source",
    "not_null_checks",
]
