SELECT policy_ref, n::INT AS contact_no, '40' AS company, policy_number[:4] AS prefix, policy_number[5:] AS serial,
       'C' AS status_code, first_name, last_name,
       concat(street, CASE WHEN po_box <> '' THEN 'PO Box ' || po_box END) AS mailing_address,
       city, county, state, postal_code, c.value AS phone, 'Mobile' AS phone_type, agency_code, agency_name,
       effective_date, expiration_date, bind_date, txn_effective_date AS cancellation_date, reason,
       effective_premium, annual_premium, effective_premium_with_fees, annual_premium_with_fees
FROM policy_current, unnest(communications) WITH ORDINALITY AS x(c, n)
WHERE policy_status IN ('Policy Cancelled', 'Policy Cancelled - Signature Pending') AND c.type = 'PhNo'
