"""Reference SQL for analyses whose result plain SQL states, used to test the Spark jobs.

Each constant is DuckDB SQL over views named after the input tables; it lives
beside the DataFrame code of its analysis and is collected here by job name.
"""

from __future__ import annotations

from wildrange.plans.accessions import (
    ACCESSION_COMPILE_SQL,
    ACCESSION_MATCH_SQL,
    ACCESSION_QUARANTINE_SQL,
    ACCESSION_REPEAT_REPORT_SQL,
    GARDEN_NAME_AUDIT_SQL,
    INVENTORY_INTAKE_TREND_SQL,
    TAXON_NAME_RECONCILE_SQL,
)
from wildrange.plans.checklists import (
    CATEGORY_COUNTS_SQL,
    CHECKLIST_DIFF_SQL,
    CHECKLIST_MERGE_SQL,
    CROP_TYPES_SQL,
    TAXON_KEY_SET_SQL,
)
from wildrange.plans.occurrences import (
    HEAVY_HITTER_TAXA_SQL,
    LATE_OCCURRENCE_REPORT_SQL,
    OCCURRENCE_CURRENT_SQL,
    OCCURRENCE_FILTER_SQL,
    OCCURRENCE_QUARANTINE_SQL,
)

ORACLE_SQL: dict[str, str] = {
    "checklist_merge": CHECKLIST_MERGE_SQL,
    "checklist_diff": CHECKLIST_DIFF_SQL,
    "taxon_key_set": TAXON_KEY_SET_SQL,
    "category_counts": CATEGORY_COUNTS_SQL,
    "crop_types": CROP_TYPES_SQL,
    "occurrence_current": OCCURRENCE_CURRENT_SQL,
    "occurrence_filter": OCCURRENCE_FILTER_SQL,
    "heavy_hitter_taxa": HEAVY_HITTER_TAXA_SQL,
    "garden_name_audit": GARDEN_NAME_AUDIT_SQL,
    "accession_repeat_report": ACCESSION_REPEAT_REPORT_SQL,
    "late_occurrence_report": LATE_OCCURRENCE_REPORT_SQL,
    "accession_compile": ACCESSION_COMPILE_SQL,
    "accession_match": ACCESSION_MATCH_SQL,
    "inventory_intake_trend": INVENTORY_INTAKE_TREND_SQL,
    "taxon_name_reconcile": TAXON_NAME_RECONCILE_SQL,
    "occurrence_quarantine": OCCURRENCE_QUARANTINE_SQL,
    "accession_quarantine": ACCESSION_QUARANTINE_SQL,
}
