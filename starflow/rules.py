"""Constants for the sales feeds and their business rules."""

from datetime import date

# Feeds in each delivery, in arrival order: monitors, then mobile devices.
FEEDS = ("MON", "MOB")

# Maps feed file headers to sales column names.
HEADER_COLUMNS = {
    "Tier1_PartnerCode": "tier1_partnercode",
    "Distributor": "distributor",
    "Tier2_PartnerCode": "tier2_partnercode",
    "EndCustomer_Code": "endcustomer_code",
    "SalesDate": "salesdate",
    "Invoice_Number": "invoice_number",
    "PN": "pn",
    "QTY": "qty",
    "SalesType": "salestype",
    "Type": "product_type",
    "Tier2_PartnerState": "tier2_partnerstate",
    "Tier2_PartnerCity": "tier2_partnercity",
    "EndCustomer_State": "endcustomer_state",
    "EndCustomer_City": "endcustomer_city",
    "EndCustomer_Name": "endcustomer_name",
    "EndCustomer_ZipCode": "endcustomer_zipcode",
    "Branch": "branch",
    "Tier2_PartnerZipCode": "tier2_partnerzipcode",
    "Projeto": "projeto",
    "Week": "fiscal_week",
    "LFD": "lfd",
}
SALES_COLUMNS = tuple(HEADER_COLUMNS.values())

# The large-format display (LFD) flag does not apply to mobile devices, so a feed may omit it.
OPTIONAL_COLUMNS = ("lfd",)

# Sales columns renamed for clarity after the feeds are unioned.
RENAMED_COLUMNS = {"branch": "tier2_partnername", "lfd": "lfd_flag"}

# Strings that represent null in spreadsheets and their exports.
MISSING_SPELLINGS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Business filters: allowed sales and product types, and excluded distributors.
SALES_TYPES = ("Sellout", "Seltru")
PRODUCT_TYPES = ("MON", "LFD", "MOBILE", "TABLET", "NOTE PC")
EXCLUDED_DISTRIBUTORS = ("NAGEM_BRANDSHOP",)

# Epoch (day 0) for spreadsheet serial dates, and the valid range of sales dates.
SERIAL_EPOCH = date(1899, 12, 30)
EARLIEST_DATE = date(1677, 9, 22)
LATEST_DATE = date(2262, 4, 11)

# Company tax ID (CNPJ) format: punctuation, length, and length of the company root prefix.
TAX_ID_PUNCTUATION = "./-"
TAX_ID_WIDTH = 14
COMPANY_ROOT_WIDTH = 8

# Placeholder for a missing invoice number in a business key.
NO_INVOICE = "nan"

# Label assigned to every member of the reseller dimension.
RESELLER_NATURE = "Venda/Revenda Raiz"
