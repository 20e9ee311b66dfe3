"""Layout of the sixty tables that a home policy document is shredded into.

Downstream queries depend on these table, key and field names, including the misspellings.
"""

from dataclasses import replace

from bordereau.ingest.layout import Layout, TableSpec, declare_fields

_ADDRESS_FIELDS = "Street County City Postalcode State"
_NESTED_ADDRESS_FIELDS = " ".join(
    f"Address.{field}" for field in _ADDRESS_FIELDS.split()
)
_CONTACT_FIELDS = declare_fields(text="Type SubType Value")
_CODE_FIELDS = declare_fields(text="Code")
_COVERAGE_FIELDS = declare_fields(text="Name", money="Limit")
_FACTOR_FIELDS = declare_fields(text="Name", money="AnnualPremium")

_POLICY_TABLE = TableSpec(
    "Policy",
    "",
    declare_fields(
        text="id PolicyNumber QuoteNumber PolicyStatus PolicyStatusRemarks PolicyTerm.ValueType",
        integer="PolicyTerm.Value PreviousPolicies.NoOfClaims",
        flag="PreviousPolicies.IsPreviousPolicy",
        day="EffectiveDate ExpirationDate BindDate",
        moment="Audit.CreatedOn Audit.LastUpdatedOn",
        long="_ts",
    ),
)

_TERM_TABLES = (
    TableSpec(
        "Attributes",
        "Attributes",
        declare_fields(
            text="Client Product State QuoteValidity.ValueType",
            integer="QuoteValidity.Value",
        ),
    ),
    TableSpec("Attributes_Lob", "Attributes.LobsArr[]", _CODE_FIELDS, "LobId"),
    TableSpec("Attributes_States", "Attributes.StatesArr[]", _CODE_FIELDS, "States_Id"),
    TableSpec(
        "PolicyRiskAttributes",
        "PolicyRiskAttributes",
        declare_fields(
            text="BillingAccountNumber",
            long="EndorsementCount",
            number="CurrentPolicyBalance",
            flag="IsNonRenewal",
            day="OriginalInceptionDate",
        ),
    ),
    TableSpec(
        "PolicyStatusHistory",
        "PolicyStatusHistory[]",
        declare_fields(text="NewStatus", moment="ChangedDate"),
        "PolicyStatusHistory_Id",
    ),
    TableSpec(
        "PolicyCoverages",
        "PolicyCoverages.Coverages[]",
        _COVERAGE_FIELDS | declare_fields(text="Remarks"),
        "Coverages_Id",
    ),
    TableSpec("Forms", "Forms[]", _CODE_FIELDS, "Forms_Id"),
    TableSpec(
        "ExternalRefrences",
        "ExternalRefrences[]",
        declare_fields(text="System Value"),
        "ExternalRefrences_Id",
    ),
    TableSpec("DisplayRules", "DisplayRules[]", _CODE_FIELDS, "Id"),
    TableSpec("PolicyLog", "PolicyLog[]", declare_fields(text="Message"), "Id"),
)

_TRANSACTION_TABLES = (
    TableSpec(
        "Transaction",
        "Transaction",
        declare_fields(
            integer="Number OOSGroupNumber",
            text="Type Status PremiumType Reason",
            moment="Date",
            day="EffectiveDate",
        ),
        days={"BookingDay": "Date"},
    ),
    TableSpec(
        "Transaction_TransactionStatusHistory",
        "Transaction.TransactionStatusHistory",
        declare_fields(text="NewStatus"),
        "TransactionStatusHistory_Id",
    ),
    TableSpec(
        "TransactionHistory",
        "TransactionHistory[]",
        declare_fields(integer="Number", text="Type"),
        "TransactionHistory_Id",
        keyed_by_position=False,
        key_member="Number",
    ),
    TableSpec(
        "TransactionTotalPremium",
        "TransactionTotalPremium",
        declare_fields(
            money="BasicPremium EffectivePremium AnnualPremium PriorAnnualPremium Fees Taxes"
        ),
    ),
    TableSpec(
        "TransactionFeesAndTaxes",
        "TransactionFeesAndTaxes[]",
        declare_fields(
            text="Code ProductFeesAndTaxes.Status", flag="ProductFeesAndTaxes.IsTaxable"
        ),
        "TransactionFeesAndTaxes_Id",
        defaults={"ProductFeesAndTaxes_Status": ""},
    ),
)

_PREMIUM_AND_BILLING_TABLES = (
    TableSpec(
        "TotalPremium",
        "TotalPremium",
        declare_fields(money="EffectivePremium AnnualPremium OOSPremium"),
        defaults={"OOSPremium": 0},
    ),
    TableSpec(
        "Premium",
        "Premium",
        declare_fields(money="EffectivePremium AnnualPremium Discount"),
    ),
    TableSpec(
        "PremiumFactors", "PremiumFactors[]", _FACTOR_FIELDS, "PremiumFactors_Id"
    ),
    TableSpec(
        "DiscountAndSurcharges",
        "DiscountAndSurcharges",
        declare_fields(flag="IsClaimFree"),
        "DiscountAndSurcharges_Id",
        placeholder=1,
    ),
    TableSpec(
        "FeesAndTaxes",
        "FeesAndTaxes[]",
        declare_fields(
            text="Code Description",
            money="Amount AnnualAmount",
            flag="IsOverride IsProRated",
        ),
        "FeesAndTaxes_Id",
    ),
    TableSpec(
        "Payplan",
        "Payplan[]",
        declare_fields(
            text="PPDescription", flag="IsSelected", money="DownPaymentAmount"
        ),
        "Payplan_Id",
        placeholder=1,
        key_in_children="Payplan_Id",
        children=(
            TableSpec(
                "Payplan_Installments",
                "Installments[]",
                declare_fields(day="Date", money="DownPay"),
                "PayplanInstallments_Id",
            ),
        ),
    ),
    TableSpec(
        "Payments",
        "Payments[]",
        declare_fields(text="Id", money="Amount"),
        "Id",
        placeholder=1,
    ),
    TableSpec("PaymentTerms", "PaymentTerms", declare_fields(text="BillTo")),
    TableSpec(
        "BillingAttributes", "BillingAttributes", declare_fields(flag="IsPaperless")
    ),
    TableSpec(
        "AgentCommission",
        "AgentCommission[]",
        declare_fields(text="CommissionType TransactionType", money="Value"),
        "AgentCommission_Id",
        placeholder=1,
    ),
)


def _build_producer_tables(producer: str, text_fields: str) -> tuple[TableSpec, ...]:
    """Build the table specs for an agency or agent, whose address and array elements may be objects or scalars."""

    def build_child_table(
        path: str, child_fields: str, ordinal: str, plain_column: str
    ) -> TableSpec:
        name = f"{producer}_{path.removesuffix('[]')}"
        columns = declare_fields(text=f"{child_fields} {plain_column}")
        return TableSpec(
            name, f"{producer}.{path}", columns, ordinal, plain_column=plain_column
        )

    return (
        TableSpec(producer, producer, declare_fields(text=text_fields)),
        build_child_table("Address", _ADDRESS_FIELDS, "Address_Id", "AddressValue"),
        build_child_table(
            "Communications[]", "Type Value", "Communications_Id", "Value"
        ),
        build_child_table("Reference[]", "Type Value", "Reference_Id", "Reference"),
        build_child_table("Products[]", "Type Value", "Product_Id", "Products"),
    )


_UNDERWRITING_TABLES = (
    TableSpec(
        "Underwriting", "Underwriting[]", declare_fields(text="Code Answer"), "Id"
    ),
    TableSpec(
        "UnderWriter",
        "UnderWriter",
        declare_fields(text="Code UWAttributes.UWOffice"),
        children=(
            TableSpec(
                "UnderWriter_Communications",
                "Communications[]",
                _CONTACT_FIELDS,
                "Communications_Id",
                placeholder=0,
            ),
            TableSpec(
                "UnderWriter_Products",
                "Products[]",
                declare_fields(text="Product_Code"),
                "Products_Id",
                plain_column="Product_Code",
                placeholder=0,
            ),
        ),
    ),
    TableSpec("Rules", "Rules", declare_fields(text="Action")),
    TableSpec(
        "Rules_MatchingRules",
        "Rules.MatchingRules[]",
        declare_fields(text="Type Code"),
        "Id",
        key_member="Type",
    ),
    TableSpec(
        "PreviousPolicies",
        "PreviousPolicies",
        declare_fields(flag="IsPreviousPolicy", integer="NoOfClaims"),
    ),
    TableSpec(
        "PriorInsurances",
        "PriorInsurances",
        declare_fields(text="Carrier"),
        "PriorInsurances_Id",
        placeholder=1,
    ),
    TableSpec(
        "Claims", "Claims[]", declare_fields(text="Cause", money="Amount"), "Claims_Id"
    ),
)

_INSURED_TABLES = (
    TableSpec(
        "InsuredAccount",
        "InsuredAccount",
        declare_fields(
            text=f"FirstName MiddleName LastName Suffix DisplayName {_NESTED_ADDRESS_FIELDS} Address.PoBox",
            integer="CreditScore.Score",
        ),
        "InsuredAccount_Id",
        key_in_children="InsuredAccount_Id",
        children=(
            TableSpec(
                "InsuredAccount_Communications",
                "Communications[]",
                _CONTACT_FIELDS,
                "Communications_Id",
                placeholder=1,
                placeholder_if_empty=False,
            ),
        ),
    ),
    TableSpec(
        "InsuredAccount_BussinessInfo",
        "InsuredAccount.BusinessInfo",
        declare_fields(text="BusinessName", integer="YearsInBusiness"),
        "InsuredAccount_Id",
        key_in_children="InsuredAccount_Id",
        children=(
            TableSpec(
                "InsuredAccount_BussinessInfo_Locations",
                "Locations[]",
                declare_fields(integer="LocationNumber", text=_NESTED_ADDRESS_FIELDS),
                "Location_Id",
                placeholder=1,
                placeholder_if_empty=False,
            ),
        ),
    ),
    TableSpec(
        "JointPolicyHolders",
        "JointPolicyHolders[]",
        declare_fields(text="FirstName LastName", integer="Age.Value"),
        "JointPolicyHolders_Id",
    ),
    TableSpec(
        "ExtraEmails",
        "ExtraEmails[]",
        declare_fields(text="Email"),
        "Id",
        plain_column="Email",
    ),
)

_PROPERTIES_TABLE = TableSpec(
    "Risks_Properties",
    "Risks.Properties[]",
    declare_fields(text="UnitId UnitType Status", integer="UnitNumber PropertyAge"),
    key_member="UnitId",
    keyless_fault="missing_unit_id",
    key_in_children="Property_Id",
    children=(
        TableSpec(
            "Risks_Property_Premium",
            "Premium",
            declare_fields(money="AnnualPremium"),
            placeholder=1,
        ),
        TableSpec(
            "Risks_Property_Address",
            "Address",
            declare_fields(text=_ADDRESS_FIELDS),
            placeholder=1,
        ),
        TableSpec(
            "Risks_Property_PropertyRiskAttributes",
            "PropertyRiskAttributes",
            declare_fields(
                text="ConstructionType RoofType",
                integer="YearBuilt ProtectionClass.Protected",
                money="TIV",
                number="DistanceToCoast",
            ),
            placeholder=1,
        ),
        TableSpec(
            "Risks_Property_PropertyRiskAttributes_DogDetails",
            "PropertyRiskAttributes.DogDetails[]",
            declare_fields(text="Breed", flag="HasBitten"),
            "DD_id",
        ),
        TableSpec(
            "Risks_Property_PropertyRiskAttributes_GolfCartDetails",
            "PropertyRiskAttributes.GolfCartDetails[]",
            declare_fields(integer="Year"),
            "GCD_Id",
        ),
        TableSpec(
            "Risks_Property_Coverages",
            "Coverages[]",
            _COVERAGE_FIELDS,
            key_member="Name",
            placeholder=1,
            placeholder_if_empty=False,
        ),
        TableSpec(
            "Risks_Property_PremiumFactors",
            "PremiumFactors[]",
            _FACTOR_FIELDS,
            key_member="Name",
            placeholder=1,
            placeholder_if_empty=False,
        ),
    ),
)

POLICY_LAYOUT = Layout(
    _POLICY_TABLE,
    (
        *_TERM_TABLES,
        *_TRANSACTION_TABLES,
        *_PREMIUM_AND_BILLING_TABLES,
        *_build_producer_tables("Agency", "Code Name Status"),
        *_build_producer_tables("Agent", "Code Name Status LocationName"),
        *_UNDERWRITING_TABLES,
        *_INSURED_TABLES,
        _PROPERTIES_TABLE,
    ),
)

# Three optional arrays on a property. Without these tables, they stay in the property's ``other_members``.
_SCHEDULE_TABLES = tuple(
    TableSpec(
        f"Risks_Property_{name}",
        f"{name}[]",
        ordinal=f"{name}_Id",
        placeholder=1,
        placeholder_if_empty=False,
    )
    for name in (
        "AdditionalParties",
        "ScheduledPersonalProperty",
        "GolfCartCoverageDetails",
    )
)
POLICY_LAYOUT_WITH_SCHEDULES = replace(
    POLICY_LAYOUT,
    sections=(
        *POLICY_LAYOUT.sections[:-1],
        replace(
            _PROPERTIES_TABLE, children=_PROPERTIES_TABLE.children + _SCHEDULE_TABLES
        ),
    ),
)
