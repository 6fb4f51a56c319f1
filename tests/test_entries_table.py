"""Columns of the entry table, closed cases, CSV exports and stored tables against rebuilds."""

from __future__ import annotations
from aerocase.plans import case_jobs, quality_jobs
from aerocase.session import read_published
from aerocase.sources.scan import BAD_ROW, scan_csv_feed
from tests.frames import spark_rows

ENTRY_TYPES = {
    "string": """dossier_id dossier_internal_id dossier_domain dossier_title dossier_label dossier_channel dossier_status
        aircraft_program_code aircraft_program aircraft_type aircraft_model registration_number operator_code_icao engine_series
        engine_model component_serial_number component_part_number component_fin requestor_company_code_icao
        highest_message_urgency aircraft_status focal tr_status customer_escalated_by internal_escalated_by parts_escalated_by""",
    "int": """case_number ata_chapter ata aircraft_flight_hours aircraft_flight_cycles component_flight_cycles component_flight_hours
        number_total_messages number_closed_messages bump score""",
    "boolean": """is_dossier_migrated is_applicable_for_all_msn is_message_open has_approval_doc closed_by_back_office rdaf_delivered
        instruction_provided alten esg itd is_favorite leadership_flag customer_escalation internal_escalation parts_escalation""",
    "timestamp": """creation_time update_time submit_time closure_time message_soonest_requested_answer_time latest_action
        customer_escalated_at internal_escalated_at parts_escalated_at""",
    "date": "rts msn_rts new_request_date",
    "array<string>": "manufacturer_aircraft_id fleet_aircraft_id visible_by_company_code_icao approval_doc_type msn_text comments linked_comments",
    "array<int>": "aircraft_msn",
}


def test_entry_table_has_its_72_columns(spark, small):
    entries = case_jobs.build_case_entries(spark, small)
    expected = {name: kind for kind, names in ENTRY_TYPES.items() for name in names.split()}
    assert dict(entries.dtypes) == expected and len(entries.columns) == 72
    row = entries.filter("ata is not null").first()
    assert row.ata // 100 == row.ata_chapter and row.case_number == int(row.dossier_id)


def test_closed_cases_are_written_with_all_their_columns(spark, small):
    closed = case_jobs.close_confirmed_cases(spark, small)
    assert closed.filter("closed_by_back_office").count() > 0
    assert closed.filter("coalesce(status = 'CLSD', false) != closed_by_back_office").count() == 0
    written = read_published(spark, "case_entries")
    assert {"status", "dossier_title", "score"} <= set(written.columns) and written.count() == closed.count()


def test_csv_with_line_breaks_and_bad_rows(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_text('id,note,more\n1,"two\nlines, ""quoted""", x \n2,short\n3,a,b,c\n4,,\n')
    rows = {r.id: r for r in scan_csv_feed(spark, str(path), ["id", "more", "note", "absent"]).cache().collect()}
    assert (rows["1"].note, rows["1"].more, rows["1"].absent, rows["1"][BAD_ROW]) == ('two\nlines, "quoted"', " x ", None, None)
    assert (rows["2"][BAD_ROW], rows["3"][BAD_ROW]) == ("2,short", "3,a,b,c")
    assert (rows["4"].note, rows["4"][BAD_ROW]) == (None, None)


def test_stored_table_equals_a_rebuild(spark, small):
    assert quality_jobs.case_table_drift(spark, small).count() == 0


def test_snapshot_diff_equals_a_join_of_both_tables(spark, small):
    diff = quality_jobs.reconcile_dossier_snapshots(spark, small)
    assert spark_rows(diff.groupBy("field_name").count().select("count")).keys() == {(diff.select("dossier_internal_id").distinct().count(),)}
