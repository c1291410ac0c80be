-- Snapshot rows with the record flattened.
SELECT dataset_id, snapshot_id, file, row_index, birthdate, birth_year, iso_3166_1_country AS country,
       hl7_gender.gender AS gender, person_name.given_name AS given_name, person_name.family_name AS family_name,
       unique_id.type AS uid_type, unique_id.value AS uid_value, hashed_email.type AS hemail_type,
       hashed_email.value AS hemail_value, sha256_hashed_email.value AS sha256_email,
       mobile_id_unique_identifier.value AS mobile_id, android_advertising_id.value AS android_id,
       apple_idfa.value AS apple_idfa
FROM snapshot_rows
