"""Declared schemas of the raw extracts and the column layouts of the stored tables.

Raw extracts arrive as text (read from CSV files and a catalog workbook); only the
encounter key is an integer. Declaring the schema up front means no inference pass and
a stable Bronze layout whatever the file holds.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()


def _text_schema(first_key: bool, names: list[str]) -> T.StructType:
    fields = []
    for i, name in enumerate(names):
        kind = L if (first_key and i == 0) else S
        fields.append(T.StructField(name, kind, True))
    return T.StructType(fields)


ENCOUNTER_COLUMNS = [
    "encounter_id", "patient_code", "sex", "age", "facility_level", "service_code",
    "service", "stay_days", "systolic", "diastolic", "staff_type", "destination",
    "visit_date", "post_fed_flag", "is_capitated", "region", "province", "district",
    "ubigeo", "last_consumption_month", "cutoff_date",
]

RAW_SCHEMAS: dict[str, T.StructType] = {
    "encounters": _text_schema(True, ENCOUNTER_COLUMNS),
    "diagnoses": _text_schema(True, ["encounter_id", "diag_code", "diag_type",
                                     "cutoff_date", "last_consumption_month"]),
    "medications": _text_schema(True, ["encounter_id", "drug_code", "qty_delivered",
                                       "net_value", "cutoff_date", "last_consumption_month"]),
    "procedures": _text_schema(True, ["encounter_id", "proc_code", "qty_delivered",
                                      "net_value", "cutoff_date", "last_consumption_month"]),
    "supplies": _text_schema(True, ["encounter_id", "supply_code", "qty_delivered",
                                    "net_value", "cutoff_date", "last_consumption_month"]),
    "diagnosis_catalog": _text_schema(False, ["diag_code", "diag_name"]),
    "drug_catalog": _text_schema(False, ["drug_code", "drug_name", "presentation",
                                         "concentration"]),
    "procedure_catalog": _text_schema(False, ["proc_code", "proc_name"]),
    "supply_catalog": _text_schema(False, ["supply_code", "supply_name"]),
}

FACT_TABLES = ["encounters", "diagnoses", "medications", "procedures", "supplies"]
LINE_TABLES = ["diagnoses", "medications", "procedures", "supplies"]
CATALOG_TABLES = ["diagnosis_catalog", "drug_catalog", "procedure_catalog", "supply_catalog"]

# Code and name column of each catalog, and the line table it describes.
CATALOG_KEYS = {
    "diagnosis_catalog": ("diag_code", "diag_name"),
    "drug_catalog": ("drug_code", "drug_name"),
    "procedure_catalog": ("proc_code", "proc_name"),
    "supply_catalog": ("supply_code", "supply_name"),
}
LINE_CATALOG = {
    "diagnoses": "diagnosis_catalog",
    "medications": "drug_catalog",
    "procedures": "procedure_catalog",
    "supplies": "supply_catalog",
}

# The source's own CSV files and column names, spelled as it spells them.
SOURCE_FILES = {
    "encounters": "HTA_FUAS.csv",
    "diagnoses": "HTA_Diagnosticos.csv",
    "medications": "HTA_Medicamentos.csv",
    "procedures": "HTA_Procedimientos.csv",
    "supplies": "HTA_Insumos.csv",
}
SOURCE_NAMES = {
    "encounter_id": "ID_REGISTRO_REL",
    "patient_code": "CODIGO_ANONIMIZADO",
    "sex": "SEXO",
    "age": "EDAD",
    "facility_level": "NIVEL_EESS",
    "service_code": "CODIGO_SERV_PRESTACIONAL",
    "service": "SERVICIO_PRESTACIONAL",
    "stay_days": "DIAS_HOSP",
    "systolic": "PRES_ART_SISTOLICA",
    "diastolic": "PRES_ART_DIASTOLICA",
    "staff_type": "TIPO_PERSONAL_SALUD",
    "destination": "DESTINO_ASEGURADO",
    "visit_date": "FECHA_ATENCION",
    "post_fed_flag": "FECATE_POST_FECFED",
    "is_capitated": "ES_CAPITA",
    "region": "DEPARTAMENTO",
    "province": "PROVINCIA",
    "district": "DISTRITO",
    "ubigeo": "UBIGEO",
    "last_consumption_month": "ULTIMO_MES_CONSUMOS",
    "cutoff_date": "FECHA_CORTE",
    "diag_code": "CODDIA",
    "diag_type": "TIPO_DIAGNOSTICO",
    "drug_code": "COD_MEDICAMENTO",
    "proc_code": "COD_PROCEDIMIIENTO",
    "supply_code": "COD_INSUMO",
    "qty_delivered": "CANTIDAD_ENTREGADA",
    "net_value": "VALOR_NETO",
}

# Stored table names of the medallion layers.
BRONZE_TABLES = {
    "encounters": "bronze_hta",
    "diagnoses": "bronze_diagnosticos",
    "medications": "bronze_medicamentos",
    "procedures": "bronze_procedimientos",
    "supplies": "bronze_insumos",
}
SILVER_TABLES = {
    "encounters": "silver_hta",
    "diagnoses": "silver_diag",
    "procedures": "silver_proced",
    "medications": "silver_medica",
    "supplies": "silver_insu",
}
CONSOLIDATED_TABLE = "gold_hta_consolidado"
GOLD_HISTORY_TABLE = "gold_prestaciones_ml"
GOLD_LATEST_TABLE = "ua_hta_gold_ml"
ENCOUNTER_VIEW = "vw_hd_hta"

SILVER_ENCOUNTER_COLUMNS = [
    "encounter_id", "patient_code", "sex", "age", "facility_level", "service_code",
    "service", "stay_days", "systolic", "diastolic", "staff_type", "destination",
    "visit_date", "post_fed_flag", "is_capitated",
]

CONSOLIDATED_COLUMNS = SILVER_ENCOUNTER_COLUMNS + [
    "principal_diagnosis", "diagnosis_type", "medication_lines", "medication_units",
    "medication_cost", "medication_names", "procedure_lines", "supply_lines", "supply_cost",
]

VISIT_FEATURE_COLUMNS = CONSOLIDATED_COLUMNS + ["prev_systolic", "prev_diastolic",
                                                "days_since_prev"]

GOLD_COLUMNS = [
    "patient_code", "sex", "age", "facility_level", "service", "stay_days", "systolic",
    "diastolic", "staff_type", "target_destination", "post_fed_flag", "is_capitated",
    "principal_diagnosis", "diagnosis_type", "medication_lines", "medication_units",
    "medication_cost", "medication_names", "procedure_lines", "supply_lines", "supply_cost",
    "prev_systolic", "prev_diastolic", "days_since_prev",
]
