"""The library's analytics jobs by name: each takes (spark, tables_root)
and returns a DataFrame."""

from __future__ import annotations

from registry_lake.plans import (
    companies,
    debts,
    establishments,
    history,
    matching,
    indicators,
    ingestion,
    networks,
    partners,
    quality,
    risk,
    tax_regime,
)

JOBS = {
    fn.__name__: fn
    for fn in (
        establishments.current_establishments, companies.current_companies,
        indicators.establishment_full_view, establishments.company_branch_summary,
        establishments.active_by_municipality, establishments.openings_closures_by_month,
        establishments.top_activities_by_state, establishments.secondary_activity_counts,
        companies.capital_by_legal_form, partners.partners_per_company, partners.partner_age_profile,
        partners.multi_company_partners, partners.minor_partners_without_representative,
        partners.foreign_partners_by_country, tax_regime.simples_enrolment_timeline,
        tax_regime.mei_tenure_distribution, establishments.cohort_survival,
        establishments.shared_address_clusters, establishments.shared_contact_clusters,
        establishments.email_domain_counts, quality.date_quality_report,
        establishments.special_situation_report, establishments.status_reason_breakdown,
        establishments.foreign_establishments, establishments.cep_prefix_density,
        indicators.indicators_by_activity, companies.capital_outliers, indicators.indicators_by_state,
        indicators.publish_state_indicators, history.upsert_release, history.establishment_status_history,
        history.release_change_summary, history.status_transitions, quality.duplicate_rows_report,
        quality.late_landings, quality.invalid_check_digits, quality.quarantine_invalid_establishments,
        quality.orphan_references, establishments.head_office_anomalies, history.partner_changes,
        history.active_companies_by_month, history.field_changes_by_release, indicators.municipality_indicators,
        ingestion.dataset_archives, ingestion.release_manifest, ingestion.raw_width_profile, ingestion.staged_release_diff,
        ingestion.parse_publication_listing, ingestion.extract_archive_links, ingestion.raw_zone_inventory,
        ingestion.shard_freshness, ingestion.shards_to_fetch, ingestion.unzip_staged_archives,
        ingestion.unreadable_staged_archives, ingestion.parse_raw_csv_lines, networks.ownership_groups,
        networks.ultimate_owners, networks.business_networks, networks.approx_distinct_partners_by_state,
        companies.approx_capital_quantiles, establishments.approx_top_activities,
        debts.debt_status_at_registration, debts.tax_debt_by_ownership_group,
        matching.partner_identity_resolution, matching.reviewed_partner_matching, risk.closure_risk_scores,
    )
}
