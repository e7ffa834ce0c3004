SELECT submitted_at, name, mobile, email,
       CASE WHEN name IS NULL OR name = '' THEN 'missing_name'
            WHEN mobile IS NULL OR mobile = '' THEN 'missing_mobile'
            WHEN email IS NULL OR email = '' THEN 'missing_email'
            WHEN length(name) > 100 THEN 'name_too_long'
            WHEN length(mobile) > 20 THEN 'mobile_too_long'
            WHEN length(email) > 100 THEN 'email_too_long'
       END AS reject_reason
FROM signups
