"""Schemas of landed drug-information payloads: only the fields the jobs read, as DDL."""

CONCEPTS = ("drugGroup struct<conceptGroup:array<struct<conceptProperties:"
            "array<struct<rxcui:string,name:string>>>>>")
CLASSES = ("rxclassDrugInfoList struct<rxclassDrugInfo:array<struct<rxclassMinConceptItem:"
           "struct<className:string,classType:string>>>>")
APPROVALS = ("results array<struct<application_number:string,sponsor_name:string,"
             "products:array<struct<dosage_form:string,route:string,marketing_status:string>>,"
             "submissions:array<struct<submission_status_date:string>>>>")
LABELS = "results array<struct<boxed_warning:array<string>>>"
RECALLS = ("results array<struct<recall_number:string,classification:string,"
           "reason_for_recall:string,report_date:string>>")
TRIALS = ("studies array<struct<protocolSection:struct<identificationModule:struct<nctId:string,"
          "briefTitle:string>,statusModule:struct<overallStatus:string,startDateStruct:struct<date:string>>>>>")
LIT_SEARCH = "esearchresult struct<idlist:array<string>>"
# The summary object mixes an id array with per-id objects, so it is read as a text map
# first and each per-id value is parsed on its own.
LIT_SUMMARY = "result map<string,string>"
LIT_ITEM = "title string, pubdate string"

TRIAL_LINK = "https://clinicaltrials.gov/study/"
PUBMED_LINK = "https://pubmed.ncbi.nlm.nih.gov/"
