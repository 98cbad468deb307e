-- uses: keyed_applications, clean_cohorts
SELECT * FROM keyed_applications JOIN clean_cohorts USING (cohort_code)
