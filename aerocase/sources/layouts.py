"""Declared layouts of the exported feeds, as data.

A layout is an ordered list of ``(column, kind)``. Kinds: ``text``, ``int``,
``long``, ``double``, ``flag``, ``texts`` (list of text), ``ints`` (list of
integers), ``time`` (a local time column plus its ``<name>_tz`` offset
column), ``as_is`` (already typed by the export). The raw export carries the
same columns as text; the typed table carries them in layout order.
"""

from __future__ import annotations

DOSSIER_INDEX = [
    ("dossier_id", "text"),
    ("dossier_internal_id", "text"),
    ("dossier_domain", "text"),
    ("dossier_title", "text"),
    ("dossier_label", "text"),
    ("dossier_channel", "text"),
    ("is_dossier_migrated", "flag"),
    ("dossier_status", "text"),
    ("aircraft_program_code", "text"),
    ("aircraft_program", "text"),
    ("manufacturer_aircraft_id", "texts"),
    ("fleet_aircraft_id", "texts"),
    ("is_applicable_for_all_msn", "flag"),
    ("aircraft_msn", "ints"),
    ("aircraft_type", "text"),
    ("aircraft_model", "text"),
    ("registration_number", "text"),
    ("aircraft_flight_hours", "double"),
    ("aircraft_flight_cycles", "int"),
    ("operator_code_icao", "text"),
    ("engine_series", "text"),
    ("engine_model", "text"),
    ("component_serial_number", "text"),
    ("component_part_number", "text"),
    ("component_flight_cycles", "int"),
    ("component_flight_hours", "double"),
    ("component_fin", "text"),
    ("ata_chapter", "int"),
    ("ata", "text"),
    ("requestor_company_code_icao", "text"),
    ("visible_by_company_code_icao", "texts"),
    ("creation_time", "time"),
    ("update_time", "time"),
    ("submit_time", "time"),
    ("closure_time", "time"),
    ("number_total_messages", "int"),
    ("number_closed_messages", "int"),
    ("message_soonest_requested_answer_time", "time"),
    ("highest_message_urgency", "text"),
    ("is_message_open", "flag"),
    ("has_approval_doc", "flag"),
    ("approval_doc_type", "texts"),
]

MESSAGES = [
    ("source_line", "long"),
    ("message_id", "text"),
    ("message_internal_id", "text"),
    ("dossier_id", "text"),
    ("dossier_internal_id", "text"),
    ("dossier_domain", "text"),
    ("message_title", "text"),
    ("message_status", "text"),
    ("message_type", "text"),
    ("message_sub_type", "text"),
    ("from_partner_type", "text"),
    ("from_company_name", "text"),
    ("from_company_id", "text"),
    ("to_partner_type", "text"),
    ("to_company_name", "text"),
    ("to_company_id", "text"),
    ("is_from_dossier_owner", "flag"),
    ("is_to_dossier_owner", "flag"),
    ("is_from_manufacturer", "flag"),
    ("message_visibility", "text"),
    ("visible_by_company_name", "texts"),
    ("visible_by_company_id", "texts"),
    ("first_requested_answer_time", "time"),
    ("requested_answer_time", "time"),
    ("urgency", "text"),
    ("message_label", "text"),
    ("is_message_acknowledged", "flag"),
    ("acknowledged_time", "time"),
    ("is_message_new", "flag"),
    ("is_message_final_answer", "flag"),
    ("message_answer_id", "text"),
    ("message_answer_internal_id", "text"),
    ("creation_time", "time"),
    ("last_update_time", "time"),
    ("status_change_time", "time"),
    ("commit_time", "time"),
    ("submit_time", "time"),
    ("answer_time", "time"),
    ("first_planned_answer_time", "time"),
    ("planned_answer_time", "time"),
    ("external_reference", "text"),
    ("quotation_number", "text"),
    ("quotation_area", "text"),
    ("quotation_version", "text"),
    ("solution_deliverable_id", "text"),
]

DOSSIER_LINKS = [
    ("link_id", "text"),
    ("dossier_id", "text"),
    ("dossier_internal_id", "text"),
    ("dossier_domain", "text"),
    ("linked_dossier_id", "text"),
    ("linked_dossier_internal_id", "text"),
    ("linked_dossier_domain", "text"),
    ("linked_type", "text"),
]

QUALITY_REQUESTS = [
    ("request_id", "text"),
    ("dossier_id", "text"),
    ("dossier_internal_id", "text"),
    ("request_message_id", "text"),
    ("request_creation_time", "time"),
]

# The dossier metadata export: identity, classification, interruption,
# requestor, lifecycle times and post-treatment facts of every dossier.
DOSSIER_METADATA = [
    ("dossier_id", "text"),
    ("dossier_internal_id", "text"),
    ("dossier_domain", "text"),
    ("dossier_title", "text"),
    ("dossier_label", "text"),
    ("dossier_channel", "text"),
    ("is_dossier_migrated", "flag"),
    ("dossier_status", "text"),
    ("aircraft_program_code", "text"),
    ("aircraft_program", "text"),
    ("aircraft_type", "text"),
    ("aircraft_model", "text"),
    ("is_applicable_for_all_msn", "flag"),
    ("operator_code_icao", "text"),
    ("engine_series", "text"),
    ("engine_model", "text"),
    ("engine_serial_number", "text"),
    ("component_serial_number", "text"),
    ("component_part_number", "text"),
    ("component_fin", "text"),
    ("is_dossier_chargeable", "flag"),
    ("dossier_chargeable_reason", "text"),
    ("amm_reference", "text"),
    ("ipc_reference", "text"),
    ("tsm_reference", "text"),
    ("ata_chapter", "int"),
    ("ata_section", "int"),
    ("ata_paragraph", "int"),
    ("ata", "text"),
    ("topic_code", "text"),
    ("topic_code_description", "text"),
    ("topic_reference", "text"),
    ("sub_topic_code", "text"),
    ("sub_topic_code_description", "text"),
    ("is_operational_interruption", "flag"),
    ("is_technical_interruption", "flag"),
    ("event_time", "time"),
    ("interruption_duration", "int"),
    ("interruption_type", "text"),
    ("interruption_symptom_code", "text"),
    ("interruption_symptom_code_description", "text"),
    ("is_interruption_etops_edto", "flag"),
    ("departure_airport_iata", "text"),
    ("arrival_airport_iata", "text"),
    ("interruption_main_base", "text"),
    ("interruption_maintenance_action", "text"),
    ("is_interruption_validated", "flag"),
    ("interruption_ata_chapter", "int"),
    ("interruption_ata_section", "int"),
    ("interruption_sent_time", "time"),
    ("is_interruption_sent_to_ecollection", "flag"),
    ("owner_team_name", "text"),
    ("owner_routing_team_name", "text"),
    ("requestor_type", "text"),
    ("requestor_company_id", "text"),
    ("is_requestor_from_manufacturer", "flag"),
    ("requestor_company_name", "text"),
    ("requestor_company_code_icao", "text"),
    ("requestor_company_code_cki", "text"),
    ("requestor_company_cage_code", "text"),
    ("requestor_company_category", "text"),
    ("requestor_company_arp_list_id", "text"),
    ("requestor_company_country", "text"),
    ("is_dossier_visible_by_external", "flag"),
    ("dossier_creation_time", "time"),
    ("dossier_update_time", "time"),
    ("dossier_submit_time", "time"),
    ("dossier_closure_time", "time"),
    ("dossier_reopen_time", "time"),
    ("post_treatment_status", "text"),
    ("post_treatment_reason", "text"),
    ("is_post_treatment_required", "flag"),
    ("is_post_treatment_analysis_completed", "flag"),
    ("is_post_treatment_sari", "flag"),
    ("post_treatment_sari_reference", "text"),
    ("post_treatment_sari_link", "text"),
    ("post_treatment_generic_occurrence", "text"),
    ("is_post_treatment_tdo", "flag"),
    ("post_treatment_tdo_reference", "text"),
    ("is_post_treatment_manufacturing_quality", "flag"),
    ("has_post_treatment_manufacturing_quality_reference", "flag"),
    ("is_post_treatment_manufacturing_quality_notification_sent", "flag"),
    ("has_post_treatment_environment_impact", "flag"),
    ("post_treatment_environment_impact", "text"),
    ("is_post_treatment_isi", "flag"),
    ("post_treatment_isi_reference", "text"),
    ("has_post_treatment_doc_content", "flag"),
    ("post_treatment_doc_content_reference", "text"),
    ("is_post_treatment_doc_content_created", "flag"),
]


def raw_columns(layout) -> list[str]:
    """Column names of the raw export, a time becoming value and offset."""
    out = []
    for name, kind in layout:
        out.append(name)
        if kind == "time":
            out.append(f"{name}_tz")
    return out


def typed_columns(layout) -> list[str]:
    """Column names of the typed table, in layout order."""
    return raw_columns(layout)
