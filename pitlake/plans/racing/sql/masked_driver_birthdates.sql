-- uses: driver_history
SELECT users.user_email, driver_id, valid_from, forename, surname,
  CASE WHEN users.user_email IN (SELECT user_email FROM access_roles WHERE user_role = 'admin') THEN date_of_birth
    ELSE date_trunc('year', date_of_birth)::DATE END AS date_of_birth
FROM driver_history, unnest(['admin02@example.org', 'analyst01@example.org', 'nobody@example.org']) users(user_email)
