"""Definitions and schemas of the six sources that make up one delivery (a *sample*)."""

from collections.abc import Mapping
from dataclasses import dataclass, field

# Chronic condition flags on an enrolment row. A value of 1 means the condition is present.
CONDITIONS = (
    "sp_alzhdmta",
    "sp_chf",
    "sp_chrnkidn",
    "sp_cncr",
    "sp_copd",
    "sp_depressn",
    "sp_diabetes",
    "sp_ischmcht",
    "sp_osteoprs",
    "sp_ra_oa",
    "sp_strketia",
)

BENEFICIARY_COLUMNS = {
    "desynpuf_id": "string",
    "bene_birth_dt": "int",
    "bene_death_dt": "int",
    "bene_sex_ident_cd": "int",
    "sp_state_code": "int",
    "bene_county_cd": "int",
    "bene_hi_cvrage_tot_mons": "int",
    "bene_smi_cvrage_tot_mons": "int",
    **dict.fromkeys(CONDITIONS, "int"),
}

INPATIENT_DIAGNOSES = tuple(f"icd9_dgns_cd_{position}" for position in range(1, 7))

INPATIENT_COLUMNS = {
    "desynpuf_id": "string",
    "clm_id": "bigint",
    "segment": "int",
    "clm_from_dt": "int",
    "clm_thru_dt": "int",
    "prvdr_num": "string",
    "clm_pmt_amt": "double",
    "nch_prmry_pyr_clm_pd_amt": "double",
    "at_physn_npi": "bigint",
    "op_physn_npi": "bigint",
    "clm_admsn_dt": "int",
    "nch_bene_ip_ddctbl_amt": "double",
    "nch_bene_pta_coinsrnc_lblty_am": "double",
    "nch_bene_blood_ddctbl_lblty_am": "double",
    "clm_utlztn_day_cnt": "bigint",
    "nch_bene_dschrg_dt": "int",
    "clm_drg_cd": "string",
    **dict.fromkeys(INPATIENT_DIAGNOSES, "string"),
    "icd9_prcdr_cd_1": "string",
}

# Physician claims store their service lines in wide format, as <field>_1 to <field>_5.
SERVICE_LINES = range(1, 6)
SERVICE_LINE_FIELDS = {
    "prf_physn_npi": "bigint",
    "hcpcs_cd": "string",
    "line_nch_pmt_amt": "double",
    "line_bene_ptb_ddctbl_amt": "double",
    "line_bene_prmry_pyr_pd_amt": "double",
    "line_coinsrnc_amt": "double",
    "line_alowd_chrg_amt": "double",
}

CARRIER_DIAGNOSES = INPATIENT_DIAGNOSES[:4]

CARRIER_COLUMNS = {
    "desynpuf_id": "string",
    "clm_id": "bigint",
    "clm_from_dt": "int",
    "clm_thru_dt": "int",
    **dict.fromkeys(CARRIER_DIAGNOSES, "string"),
    **{
        f"{name}_{line}": data_type
        for name, data_type in SERVICE_LINE_FIELDS.items()
        for line in SERVICE_LINES
    },
}


@dataclass(frozen=True)
class Source:
    """A type of source file, and the raw table that combines those files across all samples."""

    file_type: str
    file_year: str
    table: str
    columns: Mapping[str, str] = field(compare=False, repr=False)

    @property
    def name(self) -> str:
        return f"{self.file_type}_{self.file_year}"

    @property
    def folder(self) -> str:
        """The folder containing the source's CSV files, relative to the lake root."""
        return f"bronze/{self.file_type}/{self.name}"

    @property
    def bronze_table(self) -> str:
        return f"ext_{self.name}"

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def id_columns(self) -> list[str]:
        """The ID columns required for a row to be valid."""
        return [name for name in ("desynpuf_id", "clm_id") if name in self.columns]

    @property
    def diagnosis_columns(self) -> list[str]:
        return [name for name in self.columns if name in INPATIENT_DIAGNOSES]

    @property
    def date_columns(self) -> list[str]:
        return [name for name in self.columns if name.endswith("_dt")]


ENROLMENT_YEARS = (2008, 2009, 2010)

BENEFICIARY_SOURCES = tuple(
    Source("beneficiary", str(year), f"beneficiary_{year}", BENEFICIARY_COLUMNS)
    for year in ENROLMENT_YEARS
)
INPATIENT = Source("inpatient", "2008_2010", "inpatient_claims", INPATIENT_COLUMNS)
CARRIER_A = Source("carrier", "2008_2010_a", "carrier_claims_a", CARRIER_COLUMNS)
CARRIER_B = Source("carrier", "2008_2010_b", "carrier_claims_b", CARRIER_COLUMNS)

CARRIER_SOURCES = (CARRIER_A, CARRIER_B)
CLAIM_SOURCES = (INPATIENT, *CARRIER_SOURCES)
SOURCES = (*BENEFICIARY_SOURCES, *CLAIM_SOURCES)
