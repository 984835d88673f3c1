SELECT ['Tier1_PartnerCode', 'Distributor', 'Tier2_PartnerCode', 'EndCustomer_Code', 'SalesDate',
        'Invoice_Number', 'PN', 'QTY', 'SalesType', 'Type', 'Tier2_PartnerState',
        'Tier2_PartnerCity', 'EndCustomer_State', 'EndCustomer_City', 'EndCustomer_Name',
        'EndCustomer_ZipCode', 'Branch', 'Tier2_PartnerZipCode', 'Projeto', 'Week', 'LFD'] AS names
